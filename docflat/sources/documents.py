"""Parsing export documents and deciding which ones can be loaded.

A loadable export is one JSON object whose ``meta.view.columns`` is an array of
objects that each have a name, and whose ``data`` is an array of arrays (it may
be empty).  Bodies are parsed once with :data:`DOCUMENT_SCHEMA`; a file that
fails is classified by the first reason that applies, in this order:

``empty``      the body is empty or only white space;
``not_json``   it is not one complete JSON object;
``no_rows``    it parses, but ``data`` is absent or not an array of arrays;
``no_header``  it parses, but ``meta.view.columns`` is absent or not an array
               of named objects.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflat.functions.text import WHITESPACE

CORRUPT = "_corrupt_record"

_PERSON = T.StructType([T.StructField("displayName", T.StringType()), T.StructField("id", T.StringType())])

APPROVAL_TYPE = T.StructType(
    [
        T.StructField("reviewedAt", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("submissionId", T.LongType()),
        T.StructField("submitter", _PERSON),
        T.StructField("targetAudience", T.StringType()),
    ]
)

COLUMN_TYPE = T.StructType(
    [
        T.StructField("dataTypeName", T.StringType()),
        T.StructField("fieldName", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("position", T.LongType()),
    ]
)

VIEW_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("createdAt", T.LongType()),
        T.StructField("rowsUpdatedAt", T.LongType()),
        T.StructField("publicationStage", T.StringType()),
        T.StructField("owner", _PERSON),
        T.StructField("approvals", T.ArrayType(APPROVAL_TYPE)),
        T.StructField("columns", T.ArrayType(COLUMN_TYPE)),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

# Fixed schema of an export document.  Cells are read as text: a JSON string
# keeps its text, a number its digits as written, a nested value its JSON text, null stays NULL.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("meta", T.StructType([T.StructField("view", VIEW_TYPE)])),
        T.StructField("data", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A bare number in an array that the parser would write differently: with a fraction or exponent, or -0.
_FRACTION = r"(-?[0-9]+(?:[.][0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)|-0)"
_BARE = r"([\[,][ \t\r\n]*)" + _FRACTION + r"(?=[ \t\r\n]*[,\]])"
# Any bare number that some parser would write differently, wherever it stands; 19 digits may not fit a long.
_BARE_ANYWHERE = r"([\[,:][ \t\r\n]*)" + _FRACTION.replace("|-0)", "|-0|-?[0-9]{19,})") + r"(?=[ \t\r\n]*[,\]}])"
# Quick tests, one of which any text with a bare number in an array passes.
_MAYBE, _SPACED = r"[,\[][0-9-]", (", ", "[ ", "\n")


def view(field: str | None = None, doc: str = "doc") -> Column:
    """``meta.view`` of a parsed document column, or one of its fields."""
    v = F.col(doc).getField("meta").getField("view")
    return v if field is None else v.getField(field)


def quote_fractions(body: Column, anywhere: bool = False) -> Column:
    """Put bare fractions in the arrays of a JSON text into quotes, so that a parser keeps them as written.

    With ``anywhere`` also those in objects, and very long whole numbers.

    Texts without any, nearly all, are only searched. The others are cut at their
    quotation marks: every second part lies outside strings.
    """
    pattern = _BARE_ANYWHERE if anywhere else _BARE
    escapes = (("\\\\", "\u0001"), ('\\"', "\u0002"))
    hidden = body
    for escape, sign in escapes:
        hidden = F.replace(hidden, F.lit(escape), F.lit(sign))

    def outside(part: Column, place: Column) -> Column:
        return F.when(place % 2 == 0, F.regexp_replace(part, pattern, '$1"$2"')).otherwise(part)

    quoted = F.array_join(F.transform(F.split(hidden, '"'), outside), '"')
    for escape, sign in escapes:
        quoted = F.replace(quoted, F.lit(sign), F.lit(escape))
    # JSON allows no control characters inside strings, so a text that has the signs is broken anyway.
    maybe = F.lit(True) if anywhere else reduce(or_, [body.contains(s) for s in _SPACED], body.rlike(_MAYBE))
    bare = maybe & body.rlike(pattern)
    return F.when(bare & ~body.rlike("[\u0001\u0002]"), quoted).otherwise(body)


def _reason(body: Column, found: Column, doc: Column) -> Column:
    blank = found.isNull() & (F.btrim(body, F.lit(WHITESPACE)) == F.lit(""))
    columns, data = doc.getField("meta").getField("view").getField("columns"), doc.getField("data")
    return (
        F.when(body.isNull() | blank, F.lit("empty"))
        .when(found.isNull() | (F.size(found) != 2) | doc.isNull(), F.lit("not_json"))
        .when(data.isNull() | F.exists(data, lambda r: r.isNull()), F.lit("no_rows"))
        .when(columns.isNull() | F.exists(columns, lambda c: c.isNull() | c.getField("name").isNull()), F.lit("no_header"))
    )


def parse_documents(files: DataFrame, schema: T.StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Add ``doc`` (the parsed body), ``reason`` (why it cannot be loaded, or NULL) and ``valid``.

    Parsing is a per-row expression, so it runs in the scan tasks with no shuffle
    and scales with the number of files.  A body is read as the first element of an
    array with an empty object behind it: text after the body's object, which the parser
    would otherwise ignore, then shows as an error or as another number of elements.  The parsed document is produced by a
    one-element generator: filters on ``valid`` and the many field references
    downstream then read that one value instead of having the optimizer copy the
    parse into each of them, so every body is parsed exactly once.
    """
    fields = T.StructType([f for f in schema.fields if f.name != CORRUPT])
    parse = F.from_json(F.concat(F.lit("["), quote_fractions(F.col("body")), F.lit(",{}]")), T.ArrayType(fields), _PARSE_OPTIONS)
    parsed = files.select("*", F.inline(F.array(F.struct(parse.alias("_found")))))
    docs = parsed.withColumn("doc", F.get("_found", F.lit(0)))
    reason = _reason(F.col("body"), F.col("_found"), F.col("doc"))
    return docs.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_found")


def valid_documents(docs: DataFrame) -> DataFrame:
    """Only the loadable documents of :func:`parse_documents`."""
    return docs.where(F.col("valid"))


def document_scan(docs: DataFrame) -> DataFrame:
    """Per file: ``path, valid, view_id, n_columns, n_rows`` (the last three NULL when invalid)."""
    ok = F.col("valid")
    return docs.select(
        "path",
        "valid",
        F.when(ok, view("id")).alias("view_id"),
        F.when(ok, F.size(view("columns"))).cast("int").alias("n_columns"),
        F.when(ok, F.size(F.col("doc.data"))).cast("bigint").alias("n_rows"),
    )


def read_documents(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    exact_text: bool = False,
) -> DataFrame:
    """Read a folder of multi-line JSON files, one document per file, as nested rows.

    Without ``schema`` the reader infers one.  ``_corrupt_record`` is kept so
    broken files stay visible, and ``source_file`` names each file.  Unless
    ``exact_text`` is set the reader runs with an explicit UTF-8 encoding, which is
    much faster for unquoted cells but normalises number text (``1.50`` to ``1.5``).
    """
    reader = spark.read.option("multiLine", "true").option("mode", "PERMISSIVE").option(
        "columnNameOfCorruptRecord", CORRUPT
    )
    if not exact_text:
        reader = reader.option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    return df.select("*", F.col("_metadata.file_path").alias("source_file"))


def as_documents(files_read: DataFrame) -> DataFrame:
    """Documents from :func:`read_documents` in the shape the loaders use: ``path`` and a ``doc`` struct.

    Rows are cast to text cells, so files read with an inferred schema (where a
    column of bare numbers infers as numbers) give the same records.
    """
    data = F.col("data").cast("array<array<string>>")
    return files_read.select(F.col("source_file").alias("path"), F.struct(F.col("meta"), data.alias("data")).alias("doc"))


def drop_corrupt(docs: DataFrame) -> DataFrame:
    """Keep documents the reader parsed cleanly and remove the corrupt-record column.

    Spark rejects a query over raw JSON files whose only input column is the
    corrupt record, so use the result with at least one document column (as
    every loader does) rather than, say, a bare ``count()``.
    """
    if CORRUPT not in docs.columns:
        return docs
    return docs.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
