"""Extract the main content of web pages by inferring each host's template from token equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003:

1. Tokens that occur equally often on every page of a host form an equivalence class. Spark groups them by a
   fingerprint of that occurrence vector, using map-side partial aggregation.
2. A frequent class is valid if its tokens appear in a consistent order and it is nested in a single slot (the gap
   after a token) of its enclosing class. The nested valid classes make up the template.
3. The content of the slots is the page's data. The article is the data under the innermost template element that
   contains most of the host's variable text.

Only counts are aggregated per host, so a host's pages are never collected into a single task. A template has no more
tokens than a few average pages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    count,
    lower,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    xxhash64,
)

from sirenhouse.llm.html_tokens import CONTAINER_TAGS, Token, tokenize
from sirenhouse.llm.text import apply_text_udf, sanitize_text
from sirenhouse.operators.joins import join_lookup
from sirenhouse.scratch import materialize

# A class is frequent if it occurs on MIN_SUPPORT_FRACTION of a host's pages, and valid if it is correctly ordered and
# nested on MIN_VALID_FRACTION of those.
MIN_SUPPORT_FRACTION = 0.2
MIN_VALID_FRACTION = 0.9
ARTICLE_TEXT_FRACTION = 2 / 3
# Minimum page count to treat text in an <article> as boilerplate. Fewer may share a headline or paragraph by chance.
FIXED_IN_ARTICLE_PAGES = 5
# Outside an <article>, blocks above this link density are treated as navigation menus.
MENU_LINK_DENSITY = 0.8
CHUNK_BYTES = 2**20

_OUTLINE_TYPE = pa.struct(
    {name: pa.list_(pa.int64()) for name in ("codes", "prose", "starts", "counts")}
)


def infer_templates(pages_df: DataFrame) -> DataFrame:
    """Return one row per `host` with an inferred `template`, which lists the tokens of its valid classes.

    Each token has its `code`, the first code of its class (`class_code`), the code after which that class is nested
    (`slot`), and its page count (`pages`). End tags also have the character counts of `varying` and `fixed` text in
    their element, and of all variable text on those pages (`all_varying`). Pages are deduplicated by host and HTML,
    and pages without a URL are ignored.
    """
    outline_type = "struct<codes: array<long>, prose: array<long>, starts: array<long>, counts: array<long>>"
    outlines_df = materialize(
        pages_df.select(_extract_host(), xxhash64("html").alias("page"), "html")
        .filter(col("host") != "")
        .withColumn(
            "outline",
            apply_text_udf(_build_outlines, outline_type, "html", CHUNK_BYTES),
        )
        .select("host", "page", "outline.*")
        .dropDuplicates(["host", "page"])
    )
    classes_df = materialize(_frequent_classes(outlines_df))
    placements_df = join_lookup(
        outlines_df.drop("counts"),
        classes_df,
        ["host"],
        spread_by=["page"],
        how="inner",
    ).mapInArrow(
        _count_placements,
        "host string, code long, class_code long, slot long, support long, "
        "pages long, varying long, fixed long, all_varying long",
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in ("pages", "varying", "fixed", "all_varying")
    ]
    valid_df = placements_df.groupBy(
        "host", "code", "class_code", "slot", "support"
    ).agg(*agg_exprs)
    valid_df = valid_df.filter(
        col("pages") >= MIN_VALID_FRACTION * col("support")
    ).drop("support")
    return materialize(
        valid_df.groupBy("host").agg(
            collect_list(struct(*valid_df.columns[1:])).alias("template")
        )
    )


def extract_articles(pages_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Add or overwrite a `text` column with the main content of each page's full `html`. All rows are preserved.

    Character references are decoded, whitespace within a block (including line breaks) collapses to one space, and
    blocks are separated by a blank line. Null HTML yields an empty string. If the host has no template or `url` is
    null, the page is treated as a single slot and extraction relies on its markup alone.
    """

    def extract_batch(
        htmls: pa.Array, hosts: pa.Array, templates: pa.Array
    ) -> pa.Array:
        rows = zip(htmls, _prepare_per_host(hosts, templates, _Template.of))
        return pa.array(
            [
                _extract_article_text(tokenize(html.as_py()), template)
                for html, template in rows
            ],
            pa.string(),
        )

    keyed_df = pages_df.select(
        _extract_host(),
        xxhash64("url", "html").alias("spread"),
        struct("*").alias("page"),
    )
    text_col = arrow_udf(extract_batch, "string")(
        sanitize_text("page.html"), "host", "template"
    )
    passthrough_cols = [
        col("page")[name].alias(name)
        for name in pages_df.columns
        if name.lower() != "text"
    ]
    return join_lookup(keyed_df, templates_df, ["host"], spread_by=["spread"]).select(
        *passthrough_cols, text_col.alias("text")
    )


def _extract_host() -> Column:
    return regexp_extract(
        lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    ).alias("host")


def _build_outlines(htmls: pa.Array) -> pa.Array:
    """Return each page's token structure without text. A token's count is set at its first occurrence, 0 elsewhere."""
    outlines = []
    for html in htmls.to_pylist():
        tokens = tokenize(html)
        counts = Counter(token.code for token in tokens)
        outlines.append(
            {
                "codes": [token.code for token in tokens],
                "prose": [_content_length(token) for token in tokens],
                "starts": [token.block.start for token in tokens],
                "counts": [counts.pop(token.code, 0) for token in tokens],
            }
        )
    return pa.array(outlines, _OUTLINE_TYPE)


def _content_length(token: Token) -> int:
    return 0 if token.block.furniture else max(len(token.text) - token.link_chars, 0)


def _frequent_classes(outlines_df: DataFrame) -> DataFrame:
    """Return each host's frequent multi-token equivalence classes, with their codes in page order."""
    tokens_df = (
        outlines_df.select(
            "host",
            "page",
            posexplode(arrays_zip("codes", "counts")).alias("position", "token"),
        )
        .filter(col("token.counts") > 0)
        .groupBy("host", col("token.codes").alias("code"))
        .agg(
            bit_xor(xxhash64("page", "token.counts")).alias("occurrences"),
            count("*").alias("support"),
            F.sum("position").alias("positions"),
        )
        .filter(col("support") > 1)
    )
    page_counts_df = materialize(outlines_df.groupBy("host").count())
    ordered_codes = sort_array(collect_list(struct("positions", "code")))["code"]
    return (
        join_lookup(
            materialize(tokens_df), page_counts_df, ["host"], spread_by=["code"]
        )
        .filter(col("support") >= MIN_SUPPORT_FRACTION * col("count"))
        .groupBy("host", "occurrences", "support")
        .agg(ordered_codes.alias("codes"))
        .filter(size("codes") > 1)
        .groupBy("host")
        .agg(collect_list(struct("codes", "support")).alias("classes"))
    )


class _TokenPosition(NamedTuple):
    """A token's position within its equivalence class."""

    class_code: int
    before: int | None
    is_last: bool
    support: int


def _index_token_positions(classes: list[dict]) -> dict[int, _TokenPosition]:
    return {
        code: _TokenPosition(
            token_class["codes"][0],
            prev_code,
            code == token_class["codes"][-1],
            token_class["support"],
        )
        for token_class in classes
        for prev_code, code in zip([None, *token_class["codes"]], token_class["codes"])
    }


def _prepare_per_host(
    hosts: pa.Array, column: pa.Array, prepare: Callable[[list[dict]], Any]
) -> Iterator[Any]:
    """Yield `prepare` applied to each row's `column` value, caching the result per host."""
    cache = {}
    for row, host in enumerate(hosts.to_pylist()):
        if host not in cache:
            cache[host] = prepare(column[row].as_py() or [])
        yield cache[host]


def _count_placements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum page counts and text lengths per token and slot, over pages where the token's class is valid in that slot."""
    column_names = [
        "host",
        "code",
        "class_code",
        "slot",
        "support",
        "pages",
        "varying",
        "fixed",
        "all_varying",
    ]
    for batch in batches:
        totals: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        outlines = batch.select(["codes", "prose", "starts"]).columns
        for row, positions in enumerate(
            _prepare_per_host(batch["host"], batch["classes"], _index_token_positions)
        ):
            host = batch["host"][row].as_py()
            codes, lengths, starts = (
                column[row].values.to_numpy().tolist() for column in outlines
            )
            slots = _resolve_class_slots(codes, positions)
            valid_tokens = {
                code: positions[code]
                for code in codes
                if code in positions and positions[code].class_code in slots
            }
            fixed_cumsum = [
                0,
                *accumulate(
                    chars * (code in valid_tokens)
                    for code, chars in zip(codes, lengths)
                ),
            ]
            varying_cumsum = [
                0,
                *accumulate(
                    chars * (code not in valid_tokens)
                    for code, chars in zip(codes, lengths)
                ),
            ]
            for end, code in enumerate(codes):
                if position := valid_tokens.pop(code, None):
                    total = totals[
                        host,
                        code,
                        position.class_code,
                        slots[position.class_code],
                        position.support,
                    ]
                    total[0] += 1
                    total[1] += varying_cumsum[end] - varying_cumsum[starts[end]]
                    total[2] += fixed_cumsum[end] - fixed_cumsum[starts[end]]
                    total[3] += varying_cumsum[-1]
        if totals:
            yield pa.record_batch(
                list(
                    map(
                        list,
                        zip(*(key + tuple(total) for key, total in totals.items())),
                    )
                ),
                column_names,
            )


def _resolve_class_slots(
    codes: list[int], positions: dict[int, _TokenPosition]
) -> dict[int, int]:
    """Return the slot of each class whose occurrences on this page are all ordered, complete and in the same slot."""
    slots: dict[int, int] = {}
    invalid_classes = set()
    # Stack of open classes, outermost first, each mapped to its most recent token.
    open_classes: dict[int, int] = {}
    for code in filter(positions.__contains__, codes):
        class_code, prev_code, is_last, _ = positions[code]
        if open_classes.get(class_code) != prev_code:
            invalid_classes.add(class_code)
            open_classes.pop(class_code, None)
            continue
        if prev_code is None:
            slot = next(reversed(open_classes.values()), class_code)
            if slots.setdefault(class_code, slot) != slot:
                invalid_classes.add(class_code)
        else:
            while (innermost := open_classes.popitem()[0]) != class_code:
                invalid_classes.add(innermost)
        if not is_last:
            open_classes[class_code] = code
    return {
        class_code: slot
        for class_code, slot in slots.items()
        if class_code not in invalid_classes and class_code not in open_classes
    }


class _Template(NamedTuple):
    """Token code lookups derived from a template for use in article extraction."""

    # End tags of elements that contain most of the variable text, and of elements whose own text is mostly variable.
    holders: set[int]
    mostly_varying: set[int]
    # Page counts of boilerplate tokens, whose class includes markup. Text-only classes are excluded because they are
    # passages shared between articles.
    fixed: dict[int, int]

    @classmethod
    def of(cls, tokens: list[dict]) -> _Template:
        end_tags = [token for token in tokens if token["code"] < 0]
        markup_classes = {token["class_code"] for token in end_tags}
        return cls(
            {
                token["code"]
                for token in end_tags
                if token["varying"] > ARTICLE_TEXT_FRACTION * token["all_varying"]
            },
            {token["code"] for token in end_tags if token["varying"] > token["fixed"]},
            {
                token["code"]: token["pages"]
                for token in tokens
                if token["class_code"] in markup_classes
            },
        )


def _extract_article_text(tokens: list[Token], template: _Template) -> str:
    text_cumsum = [
        0,
        *accumulate(bool(token.text) and not token.block.furniture for token in tokens),
    ]
    # Non-empty containers, ordered by end tag index so that inner containers come first.
    container_ends = [
        end
        for end, (code, block, *_) in enumerate(tokens)
        if code < 0
        and block.tag in CONTAINER_TAGS
        and text_cumsum[end] > text_cumsum[block.start]
    ]
    fallback_end = next(
        (end for end in container_ends if tokens[end].block.tag == "main"),
        len(tokens) - 1,
    )
    content_end = next(
        (end for end in container_ends if tokens[end].code in template.holders),
        fallback_end,
    )
    content_start = tokens[content_end].block.start

    boilerplate = template.fixed if template.holders else {}
    candidates = [
        i
        for i, token in enumerate(tokens[:content_end])
        if _content_length(token)
        and token.code not in boilerplate
        and token.link_chars <= MENU_LINK_DENSITY * len(token.text)
    ]
    headlines = [i for i in candidates if tokens[i].block.tag == "h1"]
    content_indices = {*headlines[-1:], *(i for i in candidates if i > content_start)}

    article_ends = (end for end in container_ends if tokens[end].block.tag == "article")
    overlapping_ends = [
        end
        for end in article_ends
        if tokens[end].block.start < content_end and end > content_start
    ]
    article_indices = set()
    for end in overlapping_ends:
        boilerplate = (
            template.fixed if tokens[end].code in template.mostly_varying else {}
        )
        text_indices = (
            i
            for i in range(tokens[end].block.start, end)
            if text_cumsum[i + 1] > text_cumsum[i]
        )
        article_indices.update(
            i
            for i in text_indices
            if boilerplate.get(tokens[i].code, 0) < FIXED_IN_ARTICLE_PAGES
        )
    # An <article> enclosing the content element defines the exact bounds. Nested ones may just be embedded cards.
    if overlapping_ends and (
        overlapping_ends[-1] >= content_end
        or _is_main_content(
            tokens,
            article_indices,
            content_indices,
            tokens[content_end].code in template.holders,
        )
    ):
        content_indices = article_indices
    return "\n\n".join(tokens[i].text for i in sorted(content_indices))


def _is_main_content(
    tokens: list[Token],
    article_indices: set[int],
    content_indices: set[int],
    from_template: bool,
) -> bool:
    """Return whether the main content is at `article_indices` rather than in the rest of `content_indices`.

    Two signals are used: the <article> tokens make up most of the text, and only they include a headline. Both are
    required to override inferred slots (`from_template`). Either is sufficient when relying on markup alone.
    """
    other_indices = content_indices - article_indices
    has_most_text = sum(len(tokens[i].text) for i in article_indices) > sum(
        _content_length(tokens[i]) for i in other_indices
    )
    has_headline, has_other_headline = (
        any(tokens[i].block.tag == "h1" for i in indices)
        for indices in (article_indices, other_indices)
    )
    has_sole_headline = has_headline and not has_other_headline
    return (
        (has_most_text and has_sole_headline)
        if from_template
        else (has_most_text or has_sole_headline)
    )
