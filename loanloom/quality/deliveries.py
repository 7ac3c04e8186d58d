"""Diff consecutive deliveries to show the changes that overwriting the staging tables would hide."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from loanloom.entities import ENTITIES, Entity
from loanloom.functions.expressions import aliased_columns
from loanloom.operators.relational import filter_valid_key, union_by_name
from loanloom.plans.cleaning import clean
from loanloom.sources.csv_headers import CsvDialect, read_headers
from loanloom.sources.csv_reader import accepted, read_records
from loanloom.sources.deliveries import Delivery, find_deliveries


def compare_latest_deliveries(
    spark: SparkSession, landing_dir: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Count added, removed, changed and unchanged ids per table between the two latest complete deliveries.

    Rows are compared after cleaning. Run this before loading: many removed ids suggest a truncated export, and many
    changed ids suggest a missing column.
    """
    complete = (
        delivery
        for delivery in find_deliveries(spark, landing_dir, newest_first=True)
        if delivery.complete
    )
    newer, older, *_ = [*islice(complete, 2), Delivery.empty(), Delivery.empty()]
    counts = aliased_columns(
        added="count_if(NOT was_there)",
        removed="count_if(NOT is_there)",
        changed="count_if(was_there AND is_there AND NOT same)",
        unchanged="count_if(same)",
    )
    return (
        union_by_name(
            _hash_rows(spark, entity, older, newer, dialect) for entity in ENTITIES
        )
        .groupBy("table_name", "id", "digest")
        .agg(
            *aliased_columns(
                in_older="bool_or(NOT is_newer)", in_newer="bool_or(is_newer)"
            )
        )
        .groupBy("table_name", "id")
        .agg(
            *aliased_columns(
                was_there="any(in_older)",
                is_there="any(in_newer)",
                same="every(in_older AND in_newer)",
            )
        )
        .groupBy("table_name")
        .agg(*counts)
    )


def _hash_rows(
    spark: SparkSession,
    entity: Entity,
    older: Delivery,
    newer: Delivery,
    dialect: CsvDialect,
) -> DataFrame:
    """Reduce each row of both deliveries to its id and a row hash to keep the shuffle small."""
    files = read_headers(spark, older.files[entity] + newer.files[entity], dialect)
    cleaned = clean(
        accepted(read_records(spark, files, entity.columns, dialect)),
        entity,
        keep=["filename"],
    )
    digest = f"unhex(sha2(to_json(struct({', '.join(entity.columns)})), 256))"
    return filter_valid_key(cleaned, entity.key).select(
        *aliased_columns(table_name=f"'{entity.name}'", id=entity.key, digest=digest),
        cleaned.filename.startswith(f"{newer.name}/").alias("is_newer"),
    )
