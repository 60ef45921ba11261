"""Checks for integrity constraints that a database would enforce but Parquet does not.

Results include every rule, even those that pass, so a missing row cannot be mistaken for a passing check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)

from sirenhouse import feed
from sirenhouse.functions.text import is_blank
from sirenhouse.functions.times import key_date, to_whole_seconds
from sirenhouse.operators.counting import (
    compute_with_bounded_tasks,
    repartition_by_row_count,
)
from sirenhouse.operators.frames import (
    any_of,
    df_from_values,
    translate,
    explode_rows,
    union_all,
)
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import (
    DIMENSIONS,
    ROLES,
    VALUE_COLUMNS,
    read_dimension_members,
    natural_key,
)
from sirenhouse.tables import (
    CLEAN,
    DATE_KEYS,
    DIM_DATE,
    FACT,
    MEMBER_KEYS,
    RAW,
    TEXT,
    Table,
)

UNIQUE_KEYS = {
    "raw_id": (RAW, ("bronze_id",)),
    "raw_lineage": (RAW, ("run_id", "source_row_num")),
    "clean_id": (CLEAN, ("silver_id",)),
    "clean_hash": (CLEAN, ("record_hash",)),
    "fact_id": (FACT, ("encounter_key",)),
    "fact_hash": (FACT, ("record_hash",)),
}
REQUIRED_COLUMNS = {
    CLEAN: (
        "run_id",
        "file_name",
        "source_row_num",
        "incident_dttm",
        "incident_county",
    ),
    FACT: (
        "run_id",
        "file_name",
        "source_row_number",
        "incident_date_key",
        *MEMBER_KEYS,
    ),
}

# Maps each problem code to its reported duration column and the start and end timestamps it should match.
REPORTED_MINUTES = {
    "SCENE_MINS": (
        "provider_to_scene_mins",
        "unit_notified_by_dispatch_dttm",
        "unit_arrived_on_scene_dttm",
    ),
    "DESTINATION_MINS": (
        "provider_to_destination_mins",
        "unit_left_scene_dttm",
        "patient_arrived_destination_dttm",
    ),
}
# The source rounds reported minutes, so allow this much deviation from the milestone timestamps.
MINUTES_TOLERANCE_SECS = 120


def constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    """Combine the foreign key, uniqueness and required value checks for use as a post-publish quality gate."""
    required_report = required_value_check(spark, location)
    checks = {
        "FOREIGN_KEY": fact_foreign_key_check(spark, location).select(
            "key_column", "orphan_rows"
        ),
        "UNIQUE": key_uniqueness_check(spark, location).select(
            "rule_name", "surplus_rows"
        ),
        "REQUIRED": required_report.select(
            concat_ws(".", "table_name", "column_name"), "violations"
        ),
    }
    return union_all(
        report.select(lit(kind), "*").toDF("kind", "rule_name", "violations")
        for kind, report in checks.items()
    )


def fact_foreign_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Count fact rows with no matching dimension member or calendar date, per foreign key column.

    If the date dimension has not been written yet, a date key only needs to encode a valid date.
    """
    warehouse = Warehouse.open(spark, location)
    dimension_by_key = dict.fromkeys(DATE_KEYS.values(), "date") | {
        role.key: role.dimension.name for role in ROLES
    }
    # Pre-aggregate by key so each key is joined to its dimension once, however many facts reference it.
    key_counts = (
        warehouse.read(FACT)
        .unpivot("encounter_key", list(dimension_by_key), "key_column", "member_key")
        .filter(isnotnull("member_key"))
        .groupBy("key_column", "member_key")
        .agg(count("*").alias("facts"), F.min("encounter_key").alias("first_fact"))
        .withColumn("dim_name", translate("key_column", dimension_by_key))
    )
    dates = warehouse.read(DIM_DATE).select(
        lit("date").alias("dim_name"), col("date_key").alias("member_key")
    )
    members = (
        read_dimension_members(warehouse)
        .select(dates.columns)
        .unionByName(dates)
        .withColumn("is_stored", lit(True))
    )
    is_orphan = isnull("is_stored")
    if not warehouse.pieces(DIM_DATE):
        is_orphan = when(
            col("dim_name") == "date", key_date("member_key").isNull()
        ).otherwise(is_orphan)
    checked_keys = key_counts.join(
        members, ["dim_name", "member_key"], "left"
    ).withColumn("is_orphan", is_orphan)

    all_columns = union_all(
        [checked_keys, df_from_values(spark, "key_column", dimension_by_key)]
    )
    return all_columns.groupBy("key_column").agg(
        zeroifnull(F.sum("facts")).alias("checked_rows"),
        zeroifnull(F.sum(when(col("is_orphan"), col("facts")))).alias("orphan_rows"),
        count_if("is_orphan").alias("orphan_keys"),
        F.min(when(col("is_orphan"), col("first_fact"))).alias("first_encounter_key"),
    )


def key_uniqueness_check(spark: SparkSession, location: str) -> DataFrame:
    """Count duplicated values and surplus rows for each ID, record hash and natural key."""
    warehouse = Warehouse.open(spark, location)
    key_dfs = {
        table.name: warehouse.read(table).select(_key_columns(table))
        for table in (RAW, CLEAN, FACT)
    }
    key_dfs["members"] = read_dimension_members(warehouse).select(
        "dim_name", "member_key", *VALUE_COLUMNS, "is_current"
    )
    count_dfs = (
        df.agg(lit(name).alias("name"), count("*").alias("rows"))
        for name, df in key_dfs.items()
    )
    row_counts = dict(union_all(count_dfs).collect())
    # Repartition by a hash of all key columns so a hot value in one key does not cause skew.
    repartitioned = {
        name: repartition_by_row_count(df, xxhash64(*df.columns), row_counts[name])
        for name, df in key_dfs.items()
    }

    unique_key_counts = (
        repartitioned[table.name]
        .groupBy(*key)
        .count()
        .select(lit(rule).alias("rule_name"), "count")
        for rule, (table, key) in UNIQUE_KEYS.items()
    )
    members = repartitioned["members"].withColumnRenamed("dim_name", "rule_name")
    natural_key_counts = (
        members.groupBy("rule_name", natural_key(VALUE_COLUMNS), "is_current")
        .count()
        .select("rule_name", "count")
    )
    rules = df_from_values(
        spark,
        "rule_name",
        [*UNIQUE_KEYS, *(dimension.name for dimension in DIMENSIONS)],
    )

    key_counts = union_all([*unique_key_counts, natural_key_counts, rules])
    report = key_counts.groupBy("rule_name").agg(
        zeroifnull(F.sum("count")).alias("checked_rows"),
        count_if(col("count") > 1).alias("repeated_keys"),
        zeroifnull(F.sum(col("count") - 1)).alias("surplus_rows"),
    )
    return compute_with_bounded_tasks(report, max(row_counts.values()))


def _key_columns(table: Table) -> list[str]:
    return [
        column
        for key_table, key in UNIQUE_KEYS.values()
        if key_table is table
        for column in key
    ]


def required_value_check(spark: SparkSession, location: str) -> DataFrame:
    """Count missing required values, flags other than Y or N, and malformed hashes in one scan per table."""
    warehouse = Warehouse.open(spark, location)

    def check_table(table: Table) -> DataFrame:
        metrics = (
            (
                table.name,
                column,
                count("*"),
                count_if(is_invalid),
                F.min(when(is_invalid, col(table.id_column))),
            )
            for column, is_invalid in _violations(table).items()
        )
        output_columns = [
            "table_name",
            "column_name",
            "checked_rows",
            "violations",
            "first_id",
        ]
        return warehouse.read(table).agg(explode_rows(output_columns, metrics))

    return union_all(map(check_table, REQUIRED_COLUMNS))


def _violations(table: Table) -> dict[str, Column]:
    required_checks = {
        column: is_blank(column) if table.columns[column] == TEXT else isnull(column)
        for column in REQUIRED_COLUMNS[table]
    }
    flag_checks = {flag: ~col(flag).isin("Y", "N") for flag in feed.FLAG_FIELDS}
    is_malformed_hash = isnull("record_hash") | ~col("record_hash").rlike(
        r"^[0-9A-F]{64}\z"
    )
    return required_checks | flag_checks | {"record_hash": is_malformed_hash}


def dim_width_check(spark: SparkSession, location: str) -> DataFrame:
    """Count clean values that exceed the declared dimension column width, per attribute."""
    clean = Warehouse.open(spark, location).read(CLEAN)
    widths = {name: role.dimension.width for role in ROLES for name in role.attributes}

    length_metrics = (
        (name, width, F.max(length(name))) for name, width in widths.items()
    )
    max_lengths = clean.agg(
        explode_rows(["field_name", "max_length", "longest"], length_metrics)
    )
    violations = (
        clean.filter(
            any_of(octet_length(name) > width for name, width in widths.items())
        )
        .unpivot(["silver_id", "run_id"], list(widths), "field_name", "value")
        .filter(length("value") > translate("field_name", widths))
        .groupBy("field_name")
        .agg(
            count("*").alias("rows_over"),
            count_distinct("value").alias("values_over"),
            count_distinct("run_id").alias("runs_over"),
            F.min("silver_id").alias("first_silver_id"),
        )
    )
    return max_lengths.join(violations, "field_name", "left").fillna(
        0, ["rows_over", "values_over", "runs_over"]
    )


def milestone_consistency_check(spark: SparkSession, location: str) -> DataFrame:
    """Find clean rows whose milestones are out of order or inconsistent with the crew-reported durations."""
    clean = Warehouse.open(spark, location).read(CLEAN)
    in_seconds = clean.withColumns(
        {column: to_whole_seconds(column) for column in feed.TIMESTAMP_COLUMNS}
    )

    # `greatest` skips nulls, so out-of-order timestamps are detected even across a missing milestone.
    ordering_gaps = (
        greatest(*feed.TIMESTAMP_COLUMNS[: index + 1]) - col(column)
        for index, column in enumerate(feed.TIMESTAMP_COLUMNS)
        if index
    )
    checks = [("OUT_OF_ORDER", greatest(*ordering_gaps), 0)]
    for problem, (minutes, start, end) in REPORTED_MINUTES.items():
        checks.append(
            (
                problem,
                col(minutes).cast("long") * 60 - (col(end) - col(start)),
                MINUTES_TOLERANCE_SECS,
            )
        )
    return (
        in_seconds.select(
            "silver_id",
            "run_id",
            explode_rows(["problem", "gap_secs", "tolerance"], checks),
        )
        .filter(F.abs("gap_secs") > col("tolerance"))
        .select("silver_id", "problem", "run_id", "gap_secs")
    )
