"""Rebuilding a source's lines from all of its statement uploads, and what they show beyond the facts.

Uploads replace one another month by month, as incoming batches do.  So what a
source's statements leave is a replay of all its files in upload order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.text import is_blank, trim_ws
from tierline.operators import replay
from tierline.operators.joins import sized_broadcast
from tierline.operators.ordering import ordered_positions
from tierline.operators.pricing import price_lines
from tierline.plans import statements, vendors
from tierline.plans.batches import FACT_PARTITIONS
from tierline.plans.history import filter_values
from tierline.session import Scratch
from tierline.sources.sinks import finish_writes, write_staged
from tierline.sources.tables import FACT_COLUMNS, Tables

LINE = [*statements.KEYS, *FACT_COLUMNS]
# Per layout that looks reps up in the territory rules: the rules' source, the line's
# value searched for, and whether the rules' dates count.
TERRITORY_KEYS = {
    "cygnus": ("Cygnus", "customer_name", False),
    "logiquip": ("Logiquip", "stepping_stone", True),
    "chemence": ("Chemence", "source_id", False),
    "novo": ("NOVO DIRECT", "customer_number", False),
    "sunoptic": ("Sunoptics", "customer_id", False),
    "ternio": ("Ternio", "client_name", True),
}


def current_lines(t: Tables, lines: DataFrame) -> DataFrame:
    """The statement lines that are left once every upload has replaced the months it has."""
    uploads = sized_broadcast(t.statement_files.select(
        "file_id", F.col("file_id").alias("batch_id"), F.col("uploaded_at").alias("loaded_at")))
    return replay.last_batches(lines.join(uploads, "file_id")).select(*lines.columns)


def refresh_source_facts(spark: SparkSession, base: str, data_source: str | None = None, out: str | None = None) -> DataFrame:
    """A source's lines rebuilt from all its uploads and priced at today's rates; every source by default.

    With ``out``, a fact table in partitions of source and commission year, the stored lines of
    the refreshed source give way to these.  Other sources' partitions stay as they are.
    """
    if out:
        finish_writes(spark, out)
    t, scratch = Tables(spark, base), Scratch(spark, "refresh")
    layouts = [name for name, rule in statements.HARMONISE.items() if data_source in (None, rule[0])]
    if not layouts:
        raise ValueError(f"no statement layout belongs to the source {data_source!r}")
    # Stored once: the cleaning plans are long, and both the replay and its result read the lines.
    lines = scratch.keep(statements.harmonise_all(statements.cleaned_layouts(t, only=layouts)), "lines")
    priced = price_lines(current_lines(t, lines), t.rates).select(*LINE, "tier1_amount", "tier2_diff")
    if out:
        stored = spark.read.parquet(out)
        sources = sorted({statements.HARMONISE[name][0] for name in layouts})
        touched = stored.where(F.col("data_source").isin(sources)).select(*FACT_PARTITIONS).distinct()
        new = priced.select(*[F.col(c) if c in priced.columns else F.lit(None).cast(kind).alias(c) for c, kind in stored.dtypes])
        write_staged(new, out, FACT_PARTITIONS, "partitions", touched)
    return priced


def history_by_state_and_contract(spark: SparkSession, base: str, reps: Sequence[str] = (), states: Sequence[str] = (),
                                  contracts: Sequence[str] = ()) -> DataFrame:
    """Cygnus lines by rep and customer state, Logiquip lines by rep and contract, numbered by rep per source.

    A blank contract is that of the line above, among the lines that have a rate.  States filter only
    Cygnus lines, contracts only Logiquip lines; an empty list filters nothing.
    """
    t, scratch = Tables(spark, base), Scratch(spark, "history")
    cells = vendors.rows_by_layout(t.statement_files, t.statement_cells, scratch, ["cygnus", "logiquip"])
    none = F.lit(None).cast("string")
    cygnus = vendors.clean_cygnus(t.statement_files, cells, t.territories, more=(*vendors.hashed_cells("cygnus"), "state")).withColumn("contract", none)
    logiquip = vendors.clean_logiquip(t.statement_files, cells, t.territories, more=(*vendors.hashed_cells("logiquip"), "contract")).withColumn("state", none)
    lines = scratch.keep(reduce(DataFrame.unionByName, [
        statements.harmonise_layout(df, layout, keep=["state", "contract"])
        for layout, df in (("cygnus", cygnus), ("logiquip", logiquip))]), "lines")
    left = filter_values(current_lines(t, lines), {"sales_rep": reps})
    if states:
        left = left.where((F.col("data_source") != "cygnus") | F.col("state").isin(list(states)))
    if contracts:
        left = left.where((F.col("data_source") != "logiquip") | F.col("contract").isin(list(contracts)))
    left = scratch.keep(left, "left")
    numbered = [ordered_positions(left.where(F.col("data_source") == source), "sales_rep", ["row_hash", *statements.KEYS],
                                  F.substring("row_hash", 1, 4)) for source in ("cygnus", "logiquip")]
    return numbered[0].unionByName(numbered[1]).select(
        "data_source", *statements.KEYS, "sales_rep", "state", "contract", *statements.PERIOD, "revenue_date",
        "sales_actual", "rev_actual", "position")


def unassigned_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers in uploaded statements whom no territory rule gives a rep, with what is at stake.

    ``reason`` is 'dates' where a rule names the customer but is not valid on the date of some line.
    """
    t = Tables(spark, base)

    def open_lines(layout: str, df: DataFrame) -> DataFrame:
        source, key, _ = TERRITORY_KEYS[layout]
        value: Column = trim_ws(key) if layout == "ternio" else F.col(key)
        return statements.harmonise_layout(
            df.where(F.col("sales_rep").isNull() & ~is_blank(key)).withColumns({"source": F.lit(source), "field_value": value}),
            layout, keep=["source", "field_value"])

    lines = reduce(DataFrame.unionByName, [
        open_lines(layout, df) for layout, df in statements.cleaned_layouts(t, only=tuple(TERRITORY_KEYS)).items()])
    found = lines.groupBy("source", "field_value").agg(
        F.count("*").alias("lines"), *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(25,2)").alias(name)
                                       for c, name in (("sales_actual", "sales"), ("rev_actual", "revenue"))],
        F.min("revenue_date").alias("first_date"), F.max("revenue_date").alias("last_date"))
    dated = [source for source, _, dates in TERRITORY_KEYS.values() if dates]
    named = t.territories.where(F.col("source").isin(dated)).select("source", "field_value", F.lit(True).alias("named")).distinct()
    return found.join(named, ["source", "field_value"], "left").withColumn(
        "reason", F.when(F.col("named"), "dates").otherwise("no rule")).drop("named")
