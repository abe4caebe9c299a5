"""The wording of every rule, by preset, as auditors read it."""

import pytest
from pyspark.sql import functions as F

from auditkit.plans.trade_sample import preset

DIRECT = {201: "Non-wired purchase", 202: "Non-wired redemption", 203: "Non-wired switch"}
SENIOR = {301: "Senior purchase", 302: "Senior redemption", 303: "Senior switch"}
FIRST = {101: "Representative under supervision", 102: "Leveraged account"}
NEW = {401: "New account initial transaction"}
SUPERVISION = FIRST | {103: "Purchase higher risk $2,500+", 104: "Purchase medium risk $5,000+", 105: "Purchase $10,000+", 106: "Switch In $10,000+",
                       107: "Redemption $10,000+"}
WORDING = {
    "default": SUPERVISION | DIRECT | NEW | {
        301: "Senior horizon 4 purchase", 302: "Senior horizon 4 redemption", 303: "Senior horizon 4 switch",
        304: "Senior other horizon purchase", 305: "Senior other horizon redemption", 306: "Senior other horizon switch"},
    "rolling": SUPERVISION | DIRECT | SENIOR | NEW,
    "basic": FIRST | DIRECT | SENIOR | NEW | {
        103: "Redemption $10,000+", 104: "Purchase $10,000+", 105: "Purchase medium risk $5,000+", 106: "Purchase higher risk $2,500+"},
}


@pytest.mark.parametrize("name", WORDING)
def test_rules_are_described_in_words(spark, name):
    described = spark.range(100, 500).select("id", preset(name).rules.description_column(F.col("id")).alias("text"))
    assert {r.id: r.text for r in described.where("text IS NOT NULL").collect()} == WORDING[name]
