"""Quote tables and statement exports.

Quote lines arrive in item order: each main item is followed by its child
items.  Lines are routed to local or import pricing, numbered into a price
summary per route, flattened into attribute rows and grouped into
technical blocks per distinct part.  Per-quote ordering work is a window
partitioned by quote, which keeps each quote's lines in one task and
spreads the quotes across tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptide.functions.text import norm_key, replace_all
from comptide.session import new_work_path
from comptide.sources.sinks import export_json
from comptide.sources.tables import Tables

MAIN_PLACEHOLDER = "DUMMY ARTICLE GENERAL"
CHILD_PLACEHOLDER = "DUMMY ARTICLE CHILD"
# Category labels that route a line to local pricing.
LOCAL_LEVEL2 = "AIR RECEIVER"
LOCAL_LEVEL1 = "JASA"
LOCAL_PART_PREFIX = "LOC-"
MAX_ATTRIBUTES = 50
AMOUNT = "decimal(38,10)"


def quote_lines(lines: DataFrame) -> DataFrame:
    """One row per (quote_id, item_order); repeated rows are copies."""
    return lines.dropDuplicates(["quote_id", "item_order"])


def route_quote_items(lines: DataFrame, local_parts=None, sales_org=None, channel=None) -> DataFrame:
    """Route each line to LOCAL or IMPORT pricing; children follow their main item.

    ``local_parts`` lists part numbers priced locally (default: parts whose
    number starts with ``LOC-``).
    """
    q = quote_lines(lines)
    if sales_org is not None:
        q = q.filter(F.col("sales_org") == sales_org)
    if channel is not None:
        q = q.filter(F.col("channel") == channel)
    listed = (F.col("part_no").startswith(LOCAL_PART_PREFIX) if local_parts is None
              else F.col("part_no").isin(list(local_parts)))
    own = F.when((norm_key("category_l2") == LOCAL_LEVEL2) | (norm_key("category_l1") == LOCAL_LEVEL1)
                 | F.coalesce(listed, F.lit(False)), F.lit("LOCAL")).otherwise(F.lit("IMPORT"))
    w = Window.partitionBy("quote_id").orderBy("item_order").rowsBetween(Window.unboundedPreceding, 0)
    main_route = F.last(F.when(F.col("is_main"), own), ignorenulls=True).over(w)
    return q.withColumn("route", F.when(F.col("is_main"), own).otherwise(F.coalesce(main_route, own)))


def exact_product(a: str, b: str) -> Column:
    """Product of two decimal(25,10) columns to ten places.

    Spark would cut the places of a product this wide, so whole and
    fractional parts are multiplied one by one.
    """
    def parts(name: str) -> tuple[Column, Column]:
        whole = F.expr(f"`{name}` DIV 1").cast("decimal(15,0)")
        return whole, (F.col(name) - whole).cast("decimal(10,10)")

    return reduce(add, ((x * y).cast("decimal(35,10)") for x in parts(a) for y in parts(b)))


def price_summary(routed: DataFrame) -> DataFrame:
    """Numbered priced lines and a total per quote and route.

    Mains are numbered 1, 2, ... per quote and route; children ``m.s`` with
    ``s`` restarting under each main.  Placeholder children are not priced.
    """
    kept = routed.filter(~((~F.col("is_main")) & (F.col("product_name") == CHILD_PLACEHOLDER)))
    w = Window.partitionBy("quote_id", "route").orderBy("item_order").rowsBetween(Window.unboundedPreceding, 0)
    numbered = kept.withColumn("_main_no", F.sum(F.when(F.col("is_main"), 1).otherwise(0)).over(w))
    w_sub = Window.partitionBy("quote_id", "route", "_main_no").orderBy("item_order")
    numbered = numbered.withColumn(
        "_sub_no", F.sum(F.when(F.col("is_main"), 0).otherwise(1)).over(w_sub.rowsBetween(Window.unboundedPreceding, 0)))
    number = F.when(F.col("is_main"), F.col("_main_no").cast("string")).otherwise(
        F.concat(F.col("_main_no").cast("string"), F.lit("."), F.col("_sub_no").cast("string")))
    label = F.when(F.col("is_main") & (F.col("product_name") == MAIN_PLACEHOLDER), F.col("description")) \
             .when(F.col("is_main"), F.coalesce("customer_description", "description", "product_name")) \
             .otherwise(F.col("product_name"))
    amount = exact_product("quantity", "unit_price").cast(AMOUNT)
    lines = numbered.select("quote_id", "route", number.alias("number"), label.alias("label"), amount.alias("amount"))
    totals = lines.groupBy("quote_id", "route").agg(F.sum("amount").cast(AMOUNT).alias("amount")) \
                  .select("quote_id", "route", F.lit("TOTAL").alias("number"), F.lit(None).cast("string").alias("label"),
                          "amount")
    return lines.unionByName(totals)


def quote_attribute_rows(lines: DataFrame) -> DataFrame:
    """One row per attribute value with 1-based attribute and value positions."""
    a = quote_lines(lines).select("quote_id", "item_order", F.posexplode("attributes").alias("_ap", "_attr"))
    v = a.select("quote_id", "item_order", (F.col("_ap") + 1).cast("int").alias("attr_pos"),
                 F.col("_attr.name").alias("name"), F.posexplode("_attr.values").alias("_vp", "value"))
    return v.select("quote_id", "item_order", "attr_pos", "name", (F.col("_vp") + 1).cast("int").alias("value_pos"),
                    "value")


# Notation codes used in quote texts and the characters they print as:
# squared, cubed, trade mark, degrees Celsius.
SPECIAL_CHARACTERS = {"^2": "\u00b2", "^3": "\u00b3", "^TM": "\u2122", "^OC": "\u00b0C"}


def display_name() -> Column:
    """Name shown for a main item: a placeholder's description, else the
    customer's description when not blank, else the product name."""
    customer = F.trim(F.col("customer_description"))
    return (F.when(F.col("product_name") == MAIN_PLACEHOLDER, F.col("description"))
             .when(F.coalesce(customer != "", F.lit(False)), customer)
             .otherwise(F.col("product_name")))


def _heading() -> Column:
    """Heading of a technical block, lines joined by newlines.

    Air receivers show the level-3 category and the name (no brand); other
    placeholders show only the name; parts and services show the name; all
    others show brand and level-3 category, then the name.  Non-blank remarks
    follow as a last line, except for placeholders.
    """
    c1, c2 = norm_key("category_l1"), norm_key("category_l2")
    name = display_name()
    remarks = F.when(F.trim(F.col("remarks")) != "", F.col("remarks"))
    text = (F.when(c2 == LOCAL_LEVEL2, F.concat_ws("\n", F.col("category_l3"), name, remarks))
             .when(F.col("product_name") == MAIN_PLACEHOLDER, F.concat_ws("\n", name))
             .when(c1.isin("PARTS", LOCAL_LEVEL1), F.concat_ws("\n", name, remarks))
             .otherwise(F.concat_ws("\n", F.concat_ws(" ", F.col("brand"), F.col("category_l3")), name, remarks)))
    return replace_all(text, SPECIAL_CHARACTERS)


def _listed_attributes(blocks: DataFrame, order: DataFrame, max_attributes: int) -> DataFrame:
    """The attributes of ``blocks`` that their level-4 category lists, with place, name and value.

    Where the list asks for it, the value's description follows on a line of its own.
    """
    place = Window.partitionBy("_category").orderBy("seq", "attribute_code")
    listed = (order.select(norm_key("category_l4").alias("_category"), "seq", "attribute_code", "attribute_name", "more_desc",
                           "descriptions")
              .withColumn("line_no", F.row_number().over(place)).filter(F.col("line_no") <= max_attributes))
    own = blocks.select("quote_id", "route", "block", norm_key("category_l4").alias("_category"), F.explode("attributes").alias("_a"))
    found = own.join(listed, (own._category == listed._category) & (F.col("_a.name") == F.col("attribute_code")))
    value = F.try_element_at(F.col("_a.values"), F.lit(-1))
    told = F.filter("descriptions", lambda d: F.upper(F.trim(d["value"])) == F.upper(F.trim(value)))
    more = F.when(F.upper(F.trim("more_desc")) == "Y", F.concat(F.lit("\n"), F.coalesce(F.get(told, F.lit(0))["description"], F.lit(""))))
    return found.select("quote_id", "route", "block", "line_no", F.lit("attribute").alias("kind"),
                        replace_all(F.col("attribute_name"), SPECIAL_CHARACTERS).alias("name"),
                        F.concat(replace_all(value, SPECIAL_CHARACTERS), F.coalesce(more, F.lit(""))).alias("value"))


def technical_data(lines: DataFrame, max_attributes: int = MAX_ATTRIBUTES, local_parts=None,
                   sales_org=None, channel=None, order: DataFrame | None = None) -> DataFrame:
    """Technical blocks per quote and pricing route, one per distinct main part.

    Only main items get blocks; a part already shown in the quote and route
    is skipped, while placeholder articles repeat.  Each block has a heading
    row, one row per listed attribute of the item (the first
    ``max_attributes``, last value wins), a placeholder's own name-value rows
    instead of attributes, and a closing spacer.  Blocks are numbered per
    quote and route in item order; notation codes print as their characters.
    ``order`` lists the attributes to show per level-4 category; without it an
    item shows its own in their order.
    """
    routed = route_quote_items(lines, local_parts, sales_org, channel)
    placeholder = F.col("product_name") == MAIN_PLACEHOLDER
    mains = (routed.filter(F.col("is_main"))
                   .withColumn("_part", F.when(placeholder, F.concat(F.lit("#"), F.col("item_order").cast("string")))
                                         .otherwise(F.col("part_no"))))
    first = (mains.groupBy("quote_id", "route", "_part")
                  .agg(F.min_by(F.struct(*mains.columns), "item_order").alias("r"))
                  .select("r.*"))
    w = Window.partitionBy("quote_id", "route").orderBy("item_order")
    blocks = first.withColumn("block", F.row_number().over(w).cast("int"))
    keys = ["quote_id", "route", "block"]
    heading = blocks.select(*keys, F.lit(0).alias("line_no"), F.lit("heading").alias("kind"),
                            F.lit(None).cast("string").alias("name"), _heading().alias("value"))
    attrs = (blocks.filter(~placeholder)
                   .select(*keys, F.posexplode("attributes").alias("_p", "_a"))
                   .filter(F.col("_p") < max_attributes)
                   .select(*keys, (F.col("_p") + 1).alias("line_no"), F.lit("attribute").alias("kind"),
                           replace_all(F.col("_a.name"), SPECIAL_CHARACTERS).alias("name"),
                           replace_all(F.try_element_at(F.col("_a.values"), F.lit(-1)), SPECIAL_CHARACTERS)
                           .alias("value")))
    if order is not None:
        attrs = _listed_attributes(blocks.filter(~placeholder), order, max_attributes)
    own = (blocks.filter(placeholder)
                 .select(*keys, F.posexplode("own_rows").alias("_p", "_o"))
                 .select(*keys, (F.col("_p") + 1).alias("line_no"), F.lit("own").alias("kind"),
                         replace_all(F.col("_o.name"), SPECIAL_CHARACTERS).alias("name"), F.col("_o.value").alias("value")))
    spacer = blocks.select(*keys, F.lit(10_000).alias("line_no"), F.lit("spacer").alias("kind"),
                           F.lit(None).cast("string").alias("name"), F.lit("").alias("value"))
    out = heading.unionByName(attrs).unionByName(own).unionByName(spacer)
    return out.withColumn("line_no", F.col("line_no").cast("int"))


# ----- exports --------------------------------------------------------------------------------

def export_statements_json(totals: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per position and period; return the stored records."""
    records = totals.select("position_id", "period_id", "total", "first_run_date")
    return export_json(records, path)


# ----- jobs over a folder of tables -------------------------------------------------------------

def run_route_quote_items(spark, base: str) -> DataFrame:
    return route_quote_items(Tables(spark, base)["quote_lines"]).select("quote_id", "item_order", "route")


def run_price_summary(spark, base: str) -> DataFrame:
    return price_summary(route_quote_items(Tables(spark, base)["quote_lines"]))


def run_quote_attribute_rows(spark, base: str) -> DataFrame:
    return quote_attribute_rows(Tables(spark, base)["quote_lines"])


def run_technical_data(spark, base: str) -> DataFrame:
    t = Tables(spark, base)
    return technical_data(t["quote_lines"], order=t["attribute_order"])


def run_export_statements_json(spark, base: str, out: str | None = None) -> DataFrame:
    from comptide.plans.lineage import payment_totals
    out = out or new_work_path(spark, "export_statements_json")
    return export_statements_json(payment_totals(Tables(spark, base)["payouts"]), f"{out}/statements")
