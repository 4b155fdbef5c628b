"""Build small tables with the declared schemas from partial rows."""

import datetime as dt
import decimal

from comptide.sources.schemas import SCHEMAS

D = dt.date
T = dt.datetime


def money(x):
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.0000000001"))


def make(spark, table, rows):
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    money_cols = {f.name for f in schema.fields if f.dataType.typeName() == "decimal"}
    out = []
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
        out.append(tuple(money(r.get(n)) if n in money_cols else r.get(n) for n in names))
    return spark.createDataFrame(out, schema)


def month(year, mon, period_id=1):
    start = D(year, mon, 1)
    end = D(year + (mon == 12), mon % 12 + 1, 1)
    from comptide.plans.calendar import Period
    return Period(period_id, start.strftime("%B %Y"), start, end)
