"""Explicit schemas of the policy-commission tables.

Reading with a declared schema skips inference and pins every type
(64-bit keys, decimal(25,10) amounts, zone-less timestamps).
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, ByteType, DateType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(25, 10)


def _struct(spec: str) -> StructType:
    kinds = {
        "bigint": LongType(), "int": IntegerType(), "tinyint": ByteType(), "string": StringType(),
        "date": DateType(), "ts": TimestampNTZType(), "money": MONEY, "bool": BooleanType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


SCHEMAS = {
    "periods": _struct(
        "period_id bigint, name string, parent_id bigint, calendar string, period_type string,"
        " start_date date, end_date date, remove_date date"),
    "quota_minimums": _struct("element string, country string, cycle int, value money"),
    "reason_products": _struct("product_code string, description string, remove_date date"),
    "positions": _struct(
        "position_id bigint, name string, payee_id bigint, manager_id bigint, title string,"
        " plan_name string, unit_id bigint, country string, valid_from date, valid_to date,"
        " remove_date date, is_last bool"),
    "stage_lines": _struct(
        "stage_id bigint, tenant string, batch string, order_no string, line int, subline int,"
        " event_type string, policy_no string, accounting_date date, comp_date date, value money,"
        " unit string, business_unit string, old_premium money, new_premium money,"
        " replaced_premium money, policy_start date, policy_end date, cancel_date date,"
        " action_code string, channel string, position_name string, note string, status tinyint,"
        " error_code string"),
    "txns": _struct(
        "txn_id bigint, order_no string, line int, subline int, event_type string, policy_no string,"
        " comp_date date, accounting_date date, old_premium money, new_premium money,"
        " replaced_premium money, policy_start date, policy_end date, cancel_date date,"
        " last_payment_date date, action_code string, movement_code string, offset_flag string,"
        " after_relocation bool, invoice_no string, reason_code string, value money, unit string,"
        " unit_id bigint, batch string, is_runnable bool, loaded_at ts"),
    "assignments": _struct(
        "txn_id bigint, position_id bigint, position_name string, comp_date date, set_number int,"
        " payable_credit money, clawback_base money, prior_premium money, is_processed bool"),
    "credits": _struct(
        "credit_id bigint, txn_id bigint, order_no string, position_id bigint, period_id bigint,"
        " name string, value money, comp_date date, policy_no string, policy_start date,"
        " measurement_id bigint, measurement_name string, contribution money"),
    "payouts": _struct("payment_id bigint, position_id bigint, period_id bigint, value money, run_date ts"),
    "territory_quotas": _struct(
        "tq_id bigint, program_id bigint, program_name string, program_start date, program_end date,"
        " territory_id bigint, territory_name string, territory_path string, target string,"
        " quota money, final_quota money, unit string, case_status string, tq_valid_from date,"
        " tq_valid_to date, position_id bigint, split money, link_valid_from date, link_valid_to date"),
    "plan_documents": _struct(
        "document_id bigint, position_id bigint, name string, batch string, generated ts,"
        " start_date date, end_date date, status string, accepted ts"),
}

SCHEMAS["quote_lines"] = StructType(
    _struct(
        "quote_id bigint, item_order int, is_main bool, part_no string, product_name string,"
        " description string, customer_description string, brand string, remarks string,"
        " category_l1 string, category_l2 string, category_l3 string, category_l4 string,"
        " quantity money, unit_price money, sales_org string, channel string").fields
    + [
        StructField("attributes", ArrayType(StructType([
            StructField("name", StringType()),
            StructField("values", ArrayType(StringType())),
        ]))),
        StructField("own_rows", ArrayType(StructType([
            StructField("name", StringType()),
            StructField("value", StringType()),
        ]))),
    ])

# Growing fact tables, as opposed to fixed dimensions whose size does not
# change with the data volume.
FIXED_TABLES = frozenset({"periods", "quota_minimums", "reason_products"})
