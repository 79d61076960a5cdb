"""Contract prices on made-up terms: repriced codes, codes agreed later or never, and re-submitted claims."""

from __future__ import annotations

from builders import d, kpi_fixture, layer, money

from revcycle.operators.contracts import bill_shortfalls, paid_bills, price_lines, underpaid_by_payer


def test_bills_are_priced_at_the_rate_in_force(spark):
    rows = kpi_fixture()
    line = dict(rows["charges"][2], charge_amount=money(1))
    rows["charges"] += [dict(line, charge_id="CHG010", encounter_id="ENC010", cpt_code="A", units=2, service_date=d("2024-01-31")),
                        dict(line, charge_id="CHG011", encounter_id="ENC010", cpt_code="A", units=1, service_date=d("2024-02-01"))]
    # CLM001 is submitted again and paid again: still one bill
    rows["claims"].append(dict(rows["claims"][0], claim_id="CLM001B"))
    rows["payments"].append(dict(rows["payments"][0], payment_id="PAY010", claim_id="CLM001B", payment_amount=money(50)))
    terms = [("PYR001", "A", "2023-01-01", 400), ("PYR001", "A", "2024-02-01", 500), ("PYR001", "A", "2024-02-01", 500),
             ("PYR001", "99213", "2024-01-15", 30), ("PYR002", "27447", "2024-02-11", 9), ("PYR002", "A", "2020-01-01", 1)]
    rates = spark.createDataFrame([(p, c, d(day), money(x)) for p, c, day, x in terms],
                                  "payer_id string, cpt_code string, effective_date date, allowed_amount decimal(18,2)")
    silver = layer(spark, rows)
    bills = paid_bills(silver, silver.table("claims"))
    found = bill_shortfalls(bills, price_lines(bills, silver.table("charges"), rates))
    got = {r["encounter_id"]: tuple(r)[1:] for r in found.collect()}
    # 30 + 2 * 400 + 500 expected, 900 + 50 paid; the only line of ENC030 came a day before its first term
    assert got == {"ENC010": ("PYR001", 2, 3, 0, money(1330), money(950), money(380)),
                   "ENC030": ("PYR002", 1, 1, 1, money(0), money(1000), None)}
    assert [tuple(r) for r in underpaid_by_payer(found).collect()] == [("PYR001", money(380)), ("PYR002", money(0))]
