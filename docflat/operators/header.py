"""Header operations: list a document's columns and make their names usable.

Two naming rules exist.  The verbatim rule keeps names as written and only
makes case-insensitive clashes distinct (``Make, make`` gives ``Make, make_2``).
The records rule first turns every run of characters other than ASCII letters,
digits and ``_`` into one ``_`` (``Loc.Precision`` gives ``Loc_Precision``) and
then applies the same clash rule.  In both, ``source_file`` and ``raw_data_id``
are taken by the records table itself, so a header name ``raw_data_id`` becomes
``raw_data_id_2``.  Everything is an array expression evaluated per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.functions.text import clean_column_name
from docflat.sources.documents import view

RESERVED_NAMES = ("source_file", "raw_data_id")


def header_names(columns: Column | None = None) -> Column:
    """The ``name`` of every header entry, in header order."""
    cols = view("columns") if columns is None else columns
    return F.transform(cols, lambda c: c.getField("name"))


def dedupe_names(names: Column, reserved=RESERVED_NAMES) -> Column:
    """Suffix ``_2``, ``_3``... to names equal, ignoring case, to an earlier one or to a reserved name.

    A suffix that would give another name of the header, or one given before, is
    passed over: ``Make, make, make_2`` gives ``Make, make_3, make_2``.  One left fold
    over the header: the accumulator carries the lower-cased names given so far.
    """
    taken = F.array(*[F.lit(r.lower()) for r in reserved]) if reserved else F.array().cast("array<string>")
    empty = F.array().cast("array<string>")
    every = F.transform(names, lambda n: F.lower(n))

    def step(acc, n):
        low = F.lower(n)
        used = acc.getField("seen")

        def free(k):
            name = F.concat(low, F.lit("_"), k.cast("string"))
            return ~(F.array_contains(used, name) | F.array_contains(taken, name) | F.array_contains(every, name))

        clash = F.array_contains(used, low) | F.array_contains(taken, low)
        # One of so many suffixes is free: no more names than these can be in the way.
        suffixes = F.sequence(F.lit(2), F.size(every) * 2 + F.lit(len(reserved) + 2))
        renamed = F.when(clash, F.concat(n, F.lit("_"), F.get(F.filter(suffixes, free), F.lit(0)).cast("string"))).otherwise(n)
        return F.struct(
            F.concat(used, F.array(F.lower(renamed))).alias("seen"),
            F.concat(acc.getField("out"), F.array(renamed)).alias("out"),
        )

    start = F.struct(empty.alias("seen"), empty.alias("out"))
    return F.aggregate(names, start, step, lambda acc: acc.getField("out"))


def verbatim_column_names(names: Column | None = None) -> Column:
    """Header names kept as written, clashes made distinct."""
    return dedupe_names(header_names() if names is None else names)


def record_column_names(names: Column | None = None) -> Column:
    """Header names as records-table columns: cleaned to ``[A-Za-z0-9_]`` and made distinct."""
    raw = header_names() if names is None else names
    return dedupe_names(F.transform(raw, lambda n: clean_column_name(n)))


def header_entries(docs: DataFrame) -> DataFrame:
    """One row per header entry: ``source_file, ordinal`` (1-based), ``name, data_type``."""
    return docs.select(
        F.col("path").alias("source_file"),
        F.posexplode(view("columns")).alias("pos", "c"),
    ).select(
        "source_file",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("c.name").alias("name"),
        F.col("c.dataTypeName").alias("data_type"),
    )


def name_mapping(docs: DataFrame) -> DataFrame:
    """Per header entry: ``source_file, ordinal, source_name, column_name`` under the verbatim rule."""
    return docs.select(
        F.col("path").alias("source_file"),
        F.posexplode(F.arrays_zip(header_names().alias("source_name"), verbatim_column_names().alias("column_name"))).alias(
            "pos", "e"
        ),
    ).select(
        "source_file",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("e.source_name").alias("source_name"),
        F.col("e.column_name").alias("column_name"),
    )
