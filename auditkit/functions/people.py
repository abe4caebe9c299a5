"""Names, ages and profile labels of clients and representatives.

All are native column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditkit.functions.periods import ts_literal

# Birth date the source system stores for "unknown".
BIRTH_SENTINEL = datetime(1900, 1, 1)

# Investment knowledge codes and their report labels.
KNOWLEDGE_LABELS = {"N": "Poor", "M": "Fair", "H": "Good", "E": "Excellent"}

# Report label for trades entered by a batch process rather than a person.
BATCH_USER_LABEL = "Batch User"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def client_name(tax_id="tax_id", last_name="last_name", first_name="first_name",
                registered_name="registered_name") -> Column:
    """Registered name when there is no tax id (NULL or 0), else ``last, first``.

    Parts are used as stored; the name is NULL when either part is NULL.
    """
    no_tax_id = F.coalesce(_c(tax_id), F.lit(0)) == 0
    personal = F.concat(_c(last_name), F.lit(", "), _c(first_name))
    return F.when(no_tax_id, _c(registered_name)).otherwise(personal)


def rep_name(first_name="first_name", last_name="last_name") -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(_c(first_name), F.lit(" "), _c(last_name))


def birth_missing(born_at="born_at") -> Column:
    """True when the birth date is NULL or the 1900-01-01 sentinel."""
    b = _c(born_at)
    return b.isNull() | (b == ts_literal(BIRTH_SENTINEL))


def calendar_age(as_of: datetime, born_at="born_at") -> Column:
    """Difference of calendar years, 0 when the birth date is missing (trade rules)."""
    b = _c(born_at)
    return F.when(birth_missing(b), F.lit(0)).otherwise(F.lit(as_of.year) - F.year(b)).cast("int")


def exact_age(as_of: datetime, born_at="born_at") -> Column:
    """Completed years at ``as_of``; NULL only for a NULL birth date (KYC cohorts).

    The sentinel date is not treated as missing here, so it yields an old age.
    A Feb 29 birthday advanced by whole years lands on Feb 28.
    """
    b = _c(born_at)
    years = F.lit(as_of.year) - F.year(b)
    anniversary = F.timestamp_add("YEAR", years, b)
    return (years - F.when(anniversary > ts_literal(as_of), 1).otherwise(0)).cast("int")


def clean_birth_date(born_at="born_at") -> Column:
    """Birth date with the sentinel turned into NULL."""
    b = _c(born_at)
    return F.when(birth_missing(b), F.lit(None).cast("timestamp_ntz")).otherwise(b)


def sentinel_birth_date(born_at="born_at") -> Column:
    """Birth date with NULL turned into the sentinel, as the blotter shows it."""
    return F.coalesce(_c(born_at), ts_literal(BIRTH_SENTINEL))


def knowledge_label(knowledge="knowledge") -> Column:
    """Trimmed knowledge code as its label; unlisted values pass through trimmed."""
    trimmed = F.trim(_c(knowledge))
    key = F.upper(trimmed)
    expr = None
    for code, label in KNOWLEDGE_LABELS.items():
        expr = (F.when(key == code, F.lit(label)) if expr is None
                else expr.when(key == code, F.lit(label)))
    return expr.otherwise(trimmed)


def channel(wire_number="wire_number") -> Column:
    """``D`` (direct) for a trade without a wire order number, else ``W``."""
    return F.when(_c(wire_number).isNull(), F.lit("D")).otherwise(F.lit("W"))


def batch_entry(entry_user_id="entry_user_id") -> Column:
    """True when a trade was entered by a batch process (no user, or user 0)."""
    return F.coalesce(_c(entry_user_id), F.lit(0)) == 0
