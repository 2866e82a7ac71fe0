"""Parse pieces of CSV files with headers into typed rows or rejected records, and infer schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpuslens.execution import evaluate_once, materialize, ensure_min_partitions
from corpuslens.functions.columns import bind, nested_literal
from corpuslens.reporting import log, log_metrics
from corpuslens.sources import csv_syntax
from corpuslens.sources.exports import read_exports
from corpuslens.sources.tables import POST_SCHEMA

# Record rejection reasons.
WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
# The header does not match the expected column names. The file is still read by position.
WRONG_HEADER = "wrong_header"

_BYTE_ORDER_MARK = "\ufeff"
_MAX_FILES_LOGGED = 20


def read_csv(
    spark: SparkSession, path: str, schema: str | None = POST_SCHEMA
) -> DataFrame:
    """Parse the exports at ``path`` once, log rejection counts and return the valid rows."""
    return select_valid_rows(materialize_and_report(parse_exports(spark, path, schema)))


def parse_exports(
    spark: SparkSession, path: str, schema: str | None = POST_SCHEMA
) -> DataFrame:
    """Apply ``parse_records`` to the exports at ``path``, inferring the schema if it is ``None``."""
    pieces = read_exports(spark, path)
    return parse_records(pieces, schema or infer_schema(pieces))


def split_records(pieces: DataFrame) -> DataFrame:
    """Split pieces into ``(file_id, is_header, is_too_long, record)`` rows.

    The result is repartitioned only if the scan has few input splits.
    """
    has_header = F.col("has_header")
    is_too_long = F.col("is_too_long")
    without_bom = F.ltrim("content", F.lit(_BYTE_ORDER_MARK))
    records = csv_syntax.extract_records(
        F.when(has_header, without_bom).otherwise(F.col("content"))
    )
    records = F.when(is_too_long, F.array("content")).otherwise(records)
    is_header = has_header & ~is_too_long & (F.col("index") == 0)
    exploded = pieces.select("*", F.posexplode(records).alias("index", "record"))
    return ensure_min_partitions(
        exploded.select("file_id", is_header.alias("is_header"), is_too_long, "record")
    )


def parse_records(
    pieces: DataFrame, schema: str | StructType = POST_SCHEMA
) -> DataFrame:
    """Parse and validate each data record into ``(file_id, record, row, reason, bad_column)``.

    A valid record has typed values in ``row`` and a null ``reason``. An invalid one, such as one
    with the wrong field count or unparseable values, keeps its raw text in ``record``.
    ``bad_column`` names the first column that failed to parse. A header is included only if it
    differs from the schema's column names.
    """
    row_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    expected_header = [
        field.metadata.get("header", field.name) or None for field in row_schema
    ]

    def validate_fields(values: Column) -> Column:
        typed_values = [
            csv_syntax.parse_value(
                F.get(values, i), field.dataType.simpleString()
            ).alias(field.name)
            for i, field in enumerate(row_schema)
        ]

        def build_validation_result(row: Column) -> Column:
            field_count_matches = F.size(values) == len(row_schema)
            invalid_columns = (
                F.when(F.get(values, i).isNotNull() & row[name].isNull(), name)
                for i, name in enumerate(row_schema.names)
            )
            return F.struct(
                row.alias("row"),
                field_count_matches.alias("fits"),
                F.when(field_count_matches, F.coalesce(*invalid_columns)).alias("bad"),
                (values == nested_literal(expected_header, "array<string>")).alias(
                    "names_columns"
                ),
            )

        return bind(F.struct(*typed_values), build_validation_result)

    records = split_records(pieces)
    bad_column = F.when(
        ~F.col("is_header") & ~F.col("is_too_long"), F.col("checked.bad")
    )
    reason = (
        F.when(F.col("is_header"), WRONG_HEADER)
        .when(F.col("is_too_long"), TOO_LONG)
        .when(~F.col("checked.fits"), WRONG_WIDTH)
        .when(bad_column.isNotNull() | F.col("checked.names_columns"), BAD_VALUE)
    )
    return (
        evaluate_once(
            records,
            "checked",
            bind(csv_syntax.extract_fields("record"), validate_fields),
        )
        .filter(~(F.col("is_header") & F.col("checked.names_columns")))
        .select(
            "file_id",
            F.when(reason.isNotNull(), F.col("record")).alias("record"),
            "checked.row",
            reason.alias("reason"),
            bad_column.alias("bad_column"),
        )
    )


def materialize_and_report(parsed: DataFrame) -> DataFrame:
    """Materialize parsed records for reuse and log their counts with ``report_outcomes``."""
    parsed = materialize(parsed)
    report_outcomes(parsed.groupBy(parse_outcome()).count())
    return parsed


def parse_outcome() -> Column:
    """Build the ``_outcome`` struct: the rejection ``reason`` and, on header mismatch, ``file``."""
    file = F.when(F.col("reason") == WRONG_HEADER, F.col("file_id").cast("string"))
    return F.struct("reason", file.alias("file")).alias("_outcome")


def report_outcomes(counts: DataFrame) -> None:
    """Log totals by reason from a ``count`` per ``_outcome``; warn of likely schema mismatches."""
    by_reason = dict(counts.groupBy("_outcome.reason").sum("count").collect())
    n_valid = by_reason.pop(None, 0)
    n_bad_headers = by_reason.pop(WRONG_HEADER, 0)
    log_metrics(
        "records", {"good": n_valid, "bad": sum(by_reason.values())} | by_reason
    )
    if n_bad_headers:
        files = (
            counts.select("_outcome.file")
            .dropna()
            .orderBy("file")
            .take(_MAX_FILES_LOGGED)
        )
        names = ", ".join(row.file for row in files)
        log.warning(
            "%d files have a header that differs from the schema: %s",
            n_bad_headers,
            names,
        )
    if by_reason and not n_valid:
        log.warning("every record was rejected; for other columns, use --infer-schema")


def select_valid_rows(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Select the typed columns of valid records, after any ``keep_cols`` such as ``file_id``."""
    return parsed.filter(F.col("reason").isNull()).select(*keep_cols, "row.*")


def select_invalid_records(parsed: DataFrame) -> DataFrame:
    """Return ``(file_id, record, reason, bad_column)`` for the rejected records."""
    return parsed.filter(F.col("reason") != WRONG_HEADER).drop("row")


def infer_columns(pieces: DataFrame) -> DataFrame:
    """Infer ``(position, column_name, data_type, n_values)`` for files that share a header.

    Each column gets the narrowest type that fits all its values. Repeated headers and records with
    the wrong field count are ignored. If headers differ, the most common one is used.
    """
    header = _most_common_header(pieces)
    names = nested_literal(header, "array<string>")
    raw_records = split_records(pieces.filter(~F.col("is_too_long")))
    records = evaluate_once(raw_records, "values", csv_syntax.extract_fields("record"))
    is_data_row = (
        ~F.col("is_header")
        & (F.size("values") == len(header))
        & (F.col("values") != names)
    )
    type_counts = (
        records.filter(is_data_row)
        .select(F.posexplode("values").alias("index", "value"))
        .groupBy("index")
        .agg(
            *(
                F.count(csv_syntax.parse_value("value", t)).alias(t)
                for t in csv_syntax.DATA_TYPES
            )
        )
    )

    n_values = F.coalesce("string", F.lit(0))
    candidates = (
        F.when((n_values > 0) & (F.col(t) == n_values), t)
        for t in csv_syntax.DATA_TYPES
    )
    columns = pieces.sparkSession.range(1).select(
        F.posexplode(names).alias("index", "column_name")
    )
    return columns.join(type_counts, "index", "left").select(
        (F.col("index") + 1).alias("position"),
        "column_name",
        F.coalesce(*candidates, F.lit("string")).alias("data_type"),
        n_values.alias("n_values"),
    )


def infer_schema(pieces: DataFrame) -> StructType:
    """Build a schema from ``infer_columns``. Empty or duplicate names get a position suffix."""
    schema, seen_names = StructType(), {""}
    for position, name, data_type, _ in (
        infer_columns(pieces).orderBy("position").collect()
    ):
        metadata = {"header": name or ""}
        if (name or "").lower() in seen_names:
            name = f"{name or 'column'}_{position}"
        seen_names.add(name.lower())
        schema.add(name, StructType.fromDDL(data_type), metadata=metadata)
    if not schema:
        raise ValueError("cannot infer a schema: no file has a header")
    return schema


def _most_common_header(pieces: DataFrame) -> list[str | None]:
    without_bom = F.ltrim("content", F.lit(_BYTE_ORDER_MARK))
    header = csv_syntax.extract_fields(csv_syntax.extract_first_record(without_bom))
    most_common = (
        pieces.filter("has_header AND NOT is_too_long")
        .groupBy(header.alias("names"))
        .count()
        .dropna()
        .orderBy(F.desc("count"), "names")
        .first()
    )
    return [] if most_common is None else most_common.names
