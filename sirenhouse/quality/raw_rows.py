"""Profile the raw table and report the results of type conversion and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    isnull,
    length,
    lit,
    min_by,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from sirenhouse import feed
from sirenhouse.functions.records import error_type, is_valid, with_typed_values
from sirenhouse.functions.text import canonical, is_blank, null_to_empty
from sirenhouse.operators.counting import (
    compute_with_bounded_tasks,
    repartition_by_row_count,
)
from sirenhouse.operators.edits import nearest_within_one_edit
from sirenhouse.operators.frames import df_from_values, explode_rows, union_all
from sirenhouse.operators.ordering import top_rows
from sirenhouse.operators.sizes import ensure_parallelism
from sirenhouse.scratch import materialize
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.tables import RAW


def raw_typed_view(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw row's typed values and error type. Unrecognized flag values are shown as X."""
    raw = ensure_parallelism(Warehouse.open(spark, location).read(RAW), "bronze_id")
    validated = raw.withColumn("error_type", error_type())
    return with_typed_values(validated, bad_flag="X").select(
        "bronze_id", *feed.TYPED_COLUMNS, "error_type"
    )


def raw_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile missing, padded, distinct and most frequent values per raw field, to inform rules and widths."""
    stored = Warehouse.open(spark, location).read(RAW)
    row_count = stored.count()
    raw = repartition_by_row_count(stored, "bronze_id", row_count)
    # Identify fields by index to reduce shuffle size, since every distinct value is shuffled.
    unpivoted = raw.select(
        explode_rows(["field_no", "text"], enumerate(map(col, feed.RAW_FIELDS)))
    )
    value_stats = unpivoted.groupBy("field_no", trim("text").alias("value")).agg(
        count("*").alias("rows"),
        count_if(col("text") != trim("text")).alias("padded"),
        F.max(length("text")).alias("longest"),
    )

    def sum_if(column: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(column))))

    is_populated = col("value") != ""
    all_fields = union_all(
        [value_stats, df_from_values(spark, "field_no", range(len(feed.RAW_FIELDS)))]
    )
    profile = all_fields.groupBy("field_no").agg(
        sum_if("rows", isnull("value")).alias("null_rows"),
        sum_if("rows", ~is_populated).alias("blank_rows"),
        sum_if("rows", is_populated).alias("filled_rows"),
        sum_if("padded", is_populated).alias("padded_rows"),
        count_if(is_populated).alias("distinct_values"),
        F.max("longest").alias("longest"),
        min_by("value", when(is_populated, struct(-col("rows"), "value"))).alias(
            "top_value"
        ),
        F.max(when(is_populated, col("rows")).otherwise(0)).alias("top_rows"),
    )
    report = profile.select(
        get(lit(list(feed.RAW_FIELDS)), "field_no").alias("field_name"),
        *profile.columns[1:],
    )
    return compute_with_bounded_tasks(report, row_count)


def conversion_loss_report(spark: SparkSession, location: str) -> DataFrame:
    """Count milestone timestamps and durations in valid rows that are silently cast to null, per run."""
    milestones = {
        field: typed_column
        for field, typed_column in feed.TIME_FIELDS.items()
        if field != "incident_dt"
    }
    typed_columns = milestones | {field: field for field in feed.MINUTE_FIELDS}

    def build_loss_metrics(field: str) -> tuple:
        cast_failed = col(f"has_{field}") & isnull(typed_columns[field])
        return (
            field,
            count_if(f"has_{field}"),
            count_if(cast_failed),
            F.min(when(cast_failed, col("bronze_id"))),
        )

    valid = ensure_parallelism(
        Warehouse.open(spark, location).read(RAW), "bronze_id"
    ).filter(is_valid())
    typed = with_typed_values(
        valid.withColumns({f"has_{field}": ~is_blank(field) for field in typed_columns})
    )
    report_columns = ["field_name", "filled_rows", "lost_rows"]
    report = typed.groupBy("run_id").agg(
        explode_rows(
            [*report_columns, "first_bronze_id"], map(build_loss_metrics, typed_columns)
        )
    )
    loss_rate = try_divide("lost_rows", "filled_rows")
    return report.select(
        "run_id", *report_columns, loss_rate.alias("lost_share"), "first_bronze_id"
    )


def reject_recurring_values(
    spark: SparkSession, location: str, top: int = 20
) -> DataFrame:
    """Return the `top` most frequent invalid raw values per error type, to prioritize upstream fixes."""
    invalid = (
        Warehouse.open(spark, location)
        .read(RAW)
        .filter(~is_valid())
        .withColumn("error_type", error_type())
    )
    rules = feed.RULE_FIELDS.items()
    invalid_value = coalesce(
        *(when(col("error_type") == error, trim(field)) for error, field in rules)
    )
    value_stats = materialize(
        invalid.groupBy(
            "error_type", null_to_empty(invalid_value).alias("bad_value")
        ).agg(
            count("*").alias("rejects"),
            count_distinct("run_id").alias("runs"),
            F.min("load_utc").alias("first_load_utc"),
            F.max("load_utc").alias("last_load_utc"),
        )
    )
    totals = value_stats.groupBy("error_type").agg(
        F.sum("rejects").alias("all_rejects")
    )
    ranked = top_rows(
        value_stats, ["error_type"], [desc("rejects"), "bad_value"], top, "value_rank"
    )
    return ranked.join(totals, "error_type").select(
        "error_type",
        "value_rank",
        "bad_value",
        "rejects",
        "runs",
        "first_load_utc",
        "last_load_utc",
        (col("rejects") / col("all_rejects")).alias("error_share"),
    )


def county_spelling_variants(
    spark: SparkSession, location: str, times_as_common: int = 10
) -> DataFrame:
    """Find likely typos: rare county spellings at edit distance 1 from a much more frequent spelling."""
    non_blank = (
        Warehouse.open(spark, location).read(RAW).filter(~is_blank("incident_county"))
    )
    spellings = materialize(
        non_blank.groupBy(canonical("incident_county")).count().toDF("text", "weight")
    )
    # If the most frequent neighbour is below the threshold, all others are too. A spelling is never its own suggestion.
    nearest = nearest_within_one_edit(
        spellings, spellings.filter(col("weight") >= times_as_common)
    )
    return (
        spellings.join(nearest, "text")
        .filter(col("match_weight") >= times_as_common * col("weight"))
        .select("text", "weight", "match", "match_weight")
        .toDF("spelling", "spelling_rows", "suggestion", "suggestion_rows")
    )
