"""Parse and ingest delivered CSV files. Each file is one row of `csv_files` and is parsed using its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
)

from courtcast.functions.csv_text import (
    has_stray_quotes,
    parse_integer,
    split_fields,
    split_lines,
)
from courtcast.operators.skew import lookup_join
from courtcast.session import get_shuffle_partitions
from courtcast.sources.schemas import BOX_SCORE, HEADERS, TEXT, published_fields
from courtcast.sources.stored_table import StoredTable
from courtcast.sources.workspace import cached

KINDS = ("games", "rankings", "teams")
NULLABLE_COLUMNS = {*BOX_SCORE, "ordinal_rank", "team_name"}

# Sort columns that define the arrival order of delivered lines.
ARRIVAL_ORDER = ["arrived_at", "file_id", "line_no"]


def value_columns(kind: str) -> list[str]:
    return [field.name for field in published_fields(kind)]


def check_headers(csv_files: DataFrame) -> DataFrame:
    """Return each file's missing and extra header names, its data line count, and whether it can be loaded."""
    required_by_kind = [
        when(col("kind") == kind, _required_headers(kind)) for kind in KINDS
    ]
    header_report = (
        _with_header(csv_files)
        .withColumn("needed", coalesce(*required_by_kind, array()))
        .selectExpr(
            "file_id",
            "kind",
            "array_except(needed, header) AS missing_names",
            "filter(header, name -> NOT array_contains(needed, name)) AS extra_names",
            "size(array_remove(slice(lines, 2, size(lines)), '')) AS n_lines",
        )
    )
    is_loadable = col("kind").isin(*KINDS) & expr(
        "size(missing_names) = 0 AND n_lines > 0"
    )
    return header_report.withColumn("loadable", is_loadable)


def parse_deliveries(csv_files: DataFrame, kind: str) -> DataFrame:
    """Parse files of the given kind into one row per data line, with source metadata, raw text, status and typed values.

    The status is the first match among `bad_header` (a required column is missing), `bad_width` (stray quotes, or a
    field count that differs from the header), `bad_value` and `ok`. Values are null unless the status is `ok`.
    """
    columns = value_columns(kind)
    value_checks = [
        f"({name} IS NOT NULL OR ({name in NULLABLE_COLUMNS} AND {name}_text = ''))"
        for name in columns
    ]
    status_expr = f"""
        CASE WHEN array_contains(positions, 0) THEN 'bad_header'
             WHEN has_stray_quotes OR size(fields) != width THEN 'bad_width'
             WHEN {" AND ".join(value_checks)} THEN 'ok'
             ELSE 'bad_value' END AS status"""
    return (
        _with_typed_values(_explode_data_lines(csv_files, kind), kind)
        # The generator blocks predicate pushdown of status filters, which would re-evaluate the parsing expressions.
        .selectExpr(
            *ARRIVAL_ORDER,
            "line",
            f"inline(array(struct({status_expr}, {', '.join(columns)})))",
        ).selectExpr(
            *ARRIVAL_ORDER,
            "line",
            "status",
            *[f"if(status = 'ok', {name}, NULL) AS {name}" for name in columns],
        )
    )


def filter_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the typed values and arrival-order columns of lines with status `ok`."""
    return lines.filter("status = 'ok'").drop("status", "line")


def ingest(
    csv_files: DataFrame, kind: str, accepted: StoredTable, quarantine: StoredTable
) -> None:
    """Append valid lines of the given kind to `accepted`, and the rest to `quarantine` with their status and raw text.

    Valid lines are written last, so any file present in `accepted` is fully ingested and is not parsed again. Files
    already in `quarantine` are not appended to it again. Reruns are therefore idempotent, even after a failure between
    the two writes.
    """
    with cached(
        parse_deliveries(_exclude_ingested_files(accepted, csv_files), kind)
    ) as lines:
        quarantine.append(
            _exclude_ingested_files(
                quarantine,
                lines.filter("status != 'ok'").select(*ARRIVAL_ORDER, "status", "line"),
            )
        )
        accepted.append(filter_accepted_lines(lines))


def _exclude_ingested_files(table: StoredTable, df: DataFrame) -> DataFrame:
    return (
        lookup_join(
            df, table.read().select("file_id").distinct(), ["file_id"], "left_anti"
        )
        if table.exists
        else df
    )


def _required_headers(kind: str) -> Column:
    return lit([HEADERS[name] for name in value_columns(kind)])


def _with_header(csv_files: DataFrame) -> DataFrame:
    first_line = col("lines")[0]
    header = when(first_line != "", split_fields(first_line)).otherwise(array())
    return csv_files.withColumn("lines", split_lines("csv_text")).withColumn(
        "header", header
    )


def _explode_data_lines(csv_files: DataFrame, kind: str) -> DataFrame:
    """Return one row per data line, with its fields and each required column's 1-based position (0 if missing).

    Header positions are resolved once per file. Lines are then repartitioned evenly, so a large file is parsed in
    parallel across all tasks.
    """
    files_with_positions = _with_header(csv_files.filter(col("kind") == kind)).select(
        "arrived_at",
        "file_id",
        "lines",
        transform(
            _required_headers(kind),
            lambda name: array_position("header", name).cast("int"),
        ).alias("positions"),
        array_size("header").alias("width"),
    )
    line = col("line")
    parsed_line = struct(
        split_fields(line).alias("fields"),
        has_stray_quotes(line).alias("has_stray_quotes"),
    )
    return (
        files_with_positions.selectExpr(
            "*", "posexplode_outer(lines) AS (line_index, line)"
        )
        .filter("line_index > 0 AND line != ''")
        .selectExpr(
            "arrived_at",
            "file_id",
            "line_index + 1 AS line_no",
            "line",
            "positions",
            "width",
        )
        .repartition(
            get_shuffle_partitions(csv_files.sparkSession), "file_id", "line_no"
        )
        .select("*", inline(array(parsed_line)))
    )


def _with_typed_values(lines: DataFrame, kind: str) -> DataFrame:
    """Add each required field's text as `<column>_text`, and its typed value, which is null if empty or invalid."""
    text_exprs, value_exprs = [], []
    for index, field in enumerate(published_fields(kind)):
        field_expr = f"get(fields, positions[{index}] - 1)"
        text_column = f"{field.name}_text"
        if field.dataType == TEXT:
            text_exprs.append(f"{field_expr} AS {text_column}")
            value_exprs.append(f"nullif({text_column}, '') AS {field.name}")
        else:
            text_exprs.append(f"trim({field_expr}) AS {text_column}")
            value_exprs.append(
                f"{parse_integer(text_column, field.dataType)} AS {field.name}"
            )
    return lines.selectExpr("*", *text_exprs).selectExpr("*", *value_exprs)
