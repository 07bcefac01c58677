"""Load the league tables from CSV files with a header row."""

from __future__ import annotations

import csv
from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    desc,
    expr,
    from_csv,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from courtcast.session import run_together
from courtcast.sources import files
from courtcast.sources.league import League, table_path
from courtcast.sources.schemas import HEADERS, LEAGUE_TABLES, SCHEMAS

# RFC 4180: quotes are escaped by doubling them, and whitespace is part of the field.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# File name of each table in the published single-league dataset.
PUBLISHED_FILES = {
    "games": "MRegularSeasonDetailedResults.csv",
    "playoff_games": "MNCAATourneyDetailedResults.csv",
    "rankings": "MMasseyOrdinals.csv",
    "tourney_seeds": "MNCAATourneySeeds.csv",
    "conferences": "MTeamConferences.csv",
    "teams": "MTeams.csv",
}

# SQL expressions for columns that are generated at load time when the source files do not provide them.
GENERATED_COLUMNS = {
    "game_id": "monotonically_increasing_id() + 1",
    "row_pos": "monotonically_increasing_id() + 1",
    "league_id": "1L",
    "loaded_at": "convert_timezone('UTC', localtimestamp())",
}

MAX_HEADER_BYTES = 1 << 16

# Matches a line that ends inside a quoted field. A quote opens a field only at its start; elsewhere it is a literal.
_QUOTED = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'


def read_league_csv(
    spark: SparkSession,
    path: str,
    table: str,
    headers: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read one table from a CSV file or directory, using each file's own header and the declared column types.

    `headers` maps column names to CSV headers; by default, every column except `loaded_at` is expected under its
    own name. Extra columns are ignored and empty fields are read as null. A missing header, a type mismatch or an
    unclosed quote raises an error that names the file.

    By default, files are split across tasks and read once. Set `multi_line` if quoted fields may contain line breaks;
    each file is then validated first and read in full by a single task.
    """
    columns = SCHEMAS[table].names
    headers = headers or {name: name for name in columns if name != "loaded_at"}
    required_fields = {
        headers[field.name]: field.dataType
        for field in SCHEMAS[table]
        if field.name in headers
    }
    dfs = []
    for header, uris in (_group_files_by_header(spark, path) or {"": [path]}).items():
        file_columns = next(csv.reader([header]))
        if missing := [name for name in required_fields if name not in file_columns]:
            raise ValueError(
                f"{uris[0]} cannot be loaded as {table}: its header lacks {', '.join(missing)}"
            )
        schema = StructType(
            [
                StructField(name, required_fields.get(name, StringType()))
                for name in file_columns
            ]
        )
        read_csv = _read_records if multi_line else _read_lines
        df = read_csv(spark, list(map(files.as_pattern, uris)), header, schema)
        dfs.append(df.select([f"`{name}`" for name in required_fields]))
    return reduce(DataFrame.unionByName, dfs).selectExpr(
        *[
            (
                f"`{headers[name]}` AS {name}"
                if name in headers
                else f"{GENERATED_COLUMNS[name]} AS {name}"
            )
            for name in columns
        ]
    )


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group non-empty files by header line, reading only the start of each file."""

    def read_header(uri: str) -> str | None:
        head_bytes = files.head(spark, uri, MAX_HEADER_BYTES)
        return (
            head_bytes.split(b"\n")[0].decode("utf-8-sig", "replace")
            if head_bytes
            else None
        )

    uris = sorted(spark.read.text(path).inputFiles())
    uris_by_header = {}
    for uri, header in run_together(
        spark, {uri: partial(read_header, uri) for uri in uris}
    ).items():
        if header is not None:
            uris_by_header.setdefault(header, []).append(uri)
    return uris_by_header


def _read_lines(
    spark: SparkSession, paths: list[str], header: str, schema: StructType
) -> DataFrame:
    """Parse one record per line, rejecting unclosed quotes that Spark's CSV reader would accept."""

    def parse_error(reason: str) -> Column:
        return raise_error(
            concat("file", lit(f": {reason}: "), left("value", lit(200)))
        )

    line = col("value")
    fields = from_csv(
        line,
        f"{schema.toDDL()}, _bad STRING",
        {**CSV_OPTIONS, "columnNameOfCorruptRecord": "_bad"},
    )
    validated_fields = (
        when(
            line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN),
            parse_error("a quote never closes on this line"),
        )
        .when(col("fields._bad").isNotNull(), parse_error("MALFORMED_RECORD"))
        .otherwise(col("fields"))
    )
    return (
        spark.read.text(paths)
        .filter((trim(line) != "") & (line != header.removesuffix("\r")))
        .select(
            "value", col("_metadata.file_path").alias("file"), fields.alias("fields")
        )
        # Expand the struct with a generator so that the line is not re-parsed for every column.
        .select(inline(array(validated_fields)))
    )


def _read_records(
    spark: SparkSession, paths: list[str], header: str, schema: StructType
) -> DataFrame:
    if malformed := _find_files_with_unclosed_quotes(spark.read.text(paths)).first():
        raise ValueError(f"{malformed.file}: a quote never closes")
    # Set CRLF explicitly; with auto-detection, the reader would also normalize it inside fields.
    line_sep_options = {"lineSep": "\r\n"} if header.endswith("\r") else {}
    reader = spark.read.options(
        **CSV_OPTIONS,
        **line_sep_options,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    )
    return reader.csv(paths, schema, multiLine=True)


def _find_files_with_unclosed_quotes(lines_df: DataFrame) -> DataFrame:
    """Find files that end inside a quoted field. Each line preserves, toggles or overwrites the in-quotes state."""
    quote_lines_df = lines_df.filter(col("value").contains('"')).select(
        col("_metadata.file_path").alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        col("value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("opens"),
        concat(lit('"'), "value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("stays_open"),
    )
    later_lines = (
        Window.partitionBy("file")
        .orderBy(desc("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = quote_lines_df.withColumn(
        "overruled", count_if(expr("opens = stays_open")).over(later_lines) > 0
    )
    return (
        flagged_df.filter("opens AND NOT overruled")
        .groupBy("file")
        .count()
        .filter("count % 2 = 1")
    )


def csv_league(
    spark: SparkSession, csv_dir: str, multi_line: Collection[str] = ()
) -> League:
    """Load a league from six CSV directories named after the tables, with headers matching the column names.

    `multi_line` lists the tables whose fields may contain line breaks.
    """
    return League(
        lambda table: read_league_csv(
            spark, f"{csv_dir}/{table}", table, multi_line=table in multi_line
        )
    )


def published_league(
    spark: SparkSession, csv_dir: str, multi_line: Collection[str] = ()
) -> League:
    """Load a single league from the published layout, assigning league ID 1 and numbering rows in file order."""

    def load_table(table: str) -> DataFrame:
        return read_league_csv(
            spark,
            f"{csv_dir}/{PUBLISHED_FILES[table]}",
            table,
            HEADERS,
            table in multi_line,
        )

    return League(load_table)


def store_league(spark: SparkSession, league: League, data_dir: str) -> League:
    """Write the six tables as typed Parquet to a new input directory. All headers are validated before any write."""
    tables = run_together(
        spark, {name: partial(league.table, name) for name in LEAGUE_TABLES}
    )
    writes = {
        name: partial(
            files.create_parquet_writer(tables[name]).parquet,
            table_path(data_dir, name),
        )
        for name in tables
    }
    run_together(spark, writes)
    return League.from_parquet(spark, data_dir)
