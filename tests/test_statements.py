import pytest
from pyspark.sql import functions as F

from comptide.plans import statements as st
from comptide.plans import statements_sql as sql
from tests.oracle import assert_same

CASES = [
    ("route_quote_items", st.run_route_quote_items, sql.ROUTE_QUOTE_ITEMS_SQL),
    ("price_summary", st.run_price_summary, sql.PRICE_SUMMARY_SQL),
    ("quote_attribute_rows", st.run_quote_attribute_rows, sql.QUOTE_ATTRIBUTE_ROWS_SQL),
    ("export_statements_json", st.run_export_statements_json, sql.EXPORT_STATEMENTS_JSON_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, query):
    assert assert_same(job(spark, sf001), sf001, query) > 0


def _expected_technical_data(rows, attribute_order):
    """The technical blocks of collected quote lines, computed line by line in Python."""
    special = {"^2": "\u00b2", "^3": "\u00b3", "^TM": "\u2122", "^OC": "\u00b0C"}

    def fix(text):
        if text is None:
            return None
        for code, char in special.items():
            text = text.replace(code, char)
        return text

    def norm(text):
        return (text or "").strip().upper()

    lines = {}
    for r in rows:
        lines.setdefault((r.quote_id, r.item_order), r)
    out, seen, counters, route_of_main = [], set(), {}, {}
    for (quote, order), r in sorted(lines.items()):
        own_route = "LOCAL" if (norm(r.category_l2) == "AIR RECEIVER" or norm(r.category_l1) == "JASA"
                                or r.part_no.startswith("LOC-")) else "IMPORT"
        if r.is_main:
            route_of_main[quote] = own_route
        if not r.is_main:
            continue
        route = own_route
        placeholder = r.product_name == "DUMMY ARTICLE GENERAL"
        if not placeholder:
            if (quote, route, r.part_no) in seen:
                continue
            seen.add((quote, route, r.part_no))
        block = counters[(quote, route)] = counters.get((quote, route), 0) + 1
        customer = (r.customer_description or "").strip()
        name = r.description if placeholder else (customer or r.product_name)
        remarks = [r.remarks] if (r.remarks or "").strip() else []
        if norm(r.category_l2) == "AIR RECEIVER":
            parts = [r.category_l3, name] + remarks
        elif placeholder:
            parts = [name]
        elif norm(r.category_l1) in ("PARTS", "JASA"):
            parts = [name] + remarks
        else:
            parts = [" ".join(p for p in (r.brand, r.category_l3) if p is not None), name] + remarks
        out.append((quote, route, block, 0, "heading", None, fix("\n".join(p for p in parts if p is not None))))
        if placeholder:
            for i, o in enumerate(r.own_rows):
                out.append((quote, route, block, i + 1, "own", fix(o.name), o.value))
        else:
            listed = sorted((o.seq, o.attribute_code, o) for o in attribute_order if norm(o.category_l4) == norm(r.category_l4))
            for i, (_, code, o) in enumerate(listed[:50]):
                for a in r.attributes:
                    if a.name == code:
                        told = [d.description for d in o.descriptions or [] if norm(d.value) == norm(a.values[-1])]
                        more = "\n" + "".join(told[:1]) if norm(o.more_desc) == "Y" else ""
                        out.append((quote, route, block, i + 1, "attribute", fix(o.attribute_name), fix(a.values[-1]) + more))
        out.append((quote, route, block, 10_000, "spacer", None, ""))
    return sorted(out, key=repr)


def test_technical_blocks_match_a_line_by_line_computation(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/quote_lines.parquet")
    got = sorted((tuple(r) for r in st.run_technical_data(spark, sf001)
                  .select("quote_id", "route", "block", "line_no", "kind", "name", "value").collect()), key=repr)
    order = spark.read.parquet(f"{sf001}/attribute_order.parquet")
    assert got == _expected_technical_data(lines.collect(), order.collect())
    assert any("\n" in (r[6] or "") for r in got if r[4] == "attribute")


def test_technical_heading_rules_on_made_up_lines(spark):
    # Made-up quote lines covering each heading rule, a repeated part, a placeholder and notation codes.
    from tests.builders import make
    base = dict(quote_id=1, is_main=True, category_l3="Vessel", category_l4="V", quantity=1, unit_price=1,
                sales_org="S", channel="C", attributes=[], own_rows=[], brand="Acme", remarks=None,
                customer_description=None, description="desc")
    rows = [
        dict(base, item_order=1, part_no="P1", product_name="Receiver", category_l1="COMPRESSOR",
             category_l2=" air receiver ", remarks="10 m^3"),
        dict(base, item_order=2, part_no="P2", product_name="Filter", category_l1="PARTS", category_l2="FILTERS"),
        dict(base, item_order=3, part_no="P3", product_name="Drill", category_l1="DRILLING", category_l2="RIG",
             customer_description="  Big drill^TM ", attributes=[{"name": "Temp", "values": ["1", "90^OC"]}]),
        dict(base, item_order=4, part_no="P3", product_name="Drill", category_l1="DRILLING", category_l2="RIG"),
        dict(base, item_order=5, part_no="P9", product_name="DUMMY ARTICLE GENERAL", category_l1="DRILLING",
             category_l2="RIG", description="Special", own_rows=[{"name": "Size", "value": "2"}]),
        dict(base, item_order=6, part_no="P9", product_name="DUMMY ARTICLE GENERAL", category_l1="DRILLING",
             category_l2="RIG", description="Special again"),
    ]
    got = {(r.route, r.block, r.kind, r.line_no): (r.name, r.value)
           for r in st.technical_data(make(spark, "quote_lines", rows)).collect()}
    assert got[("LOCAL", 1, "heading", 0)] == (None, "Vessel\nReceiver\n10 m\u00b3")
    assert got[("IMPORT", 1, "heading", 0)] == (None, "Filter")
    assert got[("IMPORT", 2, "heading", 0)] == (None, "Acme Vessel\nBig drill\u2122")
    assert got[("IMPORT", 2, "attribute", 1)] == ("Temp", "90\u00b0C")
    assert got[("IMPORT", 3, "heading", 0)] == (None, "Special")
    assert got[("IMPORT", 3, "own", 1)] == ("Size", "2")
    assert got[("IMPORT", 4, "heading", 0)] == (None, "Special again")
    assert ("IMPORT", 5, "heading", 0) not in got      # the repeated part P3 has no second block
