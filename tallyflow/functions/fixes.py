"""Region code and name corrections as single Column expressions.

Each rule family compiles to one ``CASE WHEN`` chain that reads the original
columns, so only the first matching rule applies and rules never cascade:
``Old Tarrow*`` loses its marker but is not then renamed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.parsing import strict_int
from tallyflow.presets import Rules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sentinel_code(code, rules: Rules) -> Column:
    """True when the raw code text is exactly one of the corrupt sentinels."""
    return _col(code).isin(list(rules.sentinel_codes))


def code_rule_applies(code, name, date_key, rules: Rules) -> Column:
    """True when one of the code rules matches the raw record."""
    cond = F.lit(False)
    for old in rules.code_remaps:
        cond = cond | (_col(code) == F.lit(old))
    for rule in rules.code_overrides:
        cond = cond | ((_col(name) == F.lit(rule.name)) & (_col(date_key) == F.lit(rule.date_key)))
    return F.coalesce(cond, F.lit(False))


def fixed_code(code, name, date_key, rules: Rules) -> Column:
    """The corrected region code as an integer (first matching rule wins).

    Remaps compare the exact raw code text; overrides compare the exact raw name
    and date key and do not look at the code.  Otherwise the code text is parsed
    strictly.
    """
    expr = None
    for old, new in rules.code_remaps.items():
        cond = _col(code) == F.lit(old)
        expr = F.when(cond, F.lit(int(new))) if expr is None else expr.when(cond, F.lit(int(new)))
    for rule in rules.code_overrides:
        cond = (_col(name) == F.lit(rule.name)) & (_col(date_key) == F.lit(rule.date_key))
        expr = (F.when(cond, F.lit(int(rule.code))) if expr is None
                else expr.when(cond, F.lit(int(rule.code))))
    parsed = strict_int(code)
    return parsed if expr is None else expr.otherwise(parsed)


def fixed_name(name, rules: Rules) -> Column:
    """The corrected region name (first matching rule wins).

    A name ending in the footnote marker is cut before the marker's first
    occurrence, without trimming.  Otherwise the exact, case-sensitive
    replacement map applies.  Other names are returned unchanged.
    """
    n = _col(name)
    marker = rules.footnote_marker
    replaced = n
    if rules.name_fixes:
        pairs = []
        for raw, fixed in rules.name_fixes.items():
            pairs += [F.lit(raw), F.lit(fixed)]
        replaced = F.coalesce(F.try_element_at(F.create_map(*pairs), n), n)
    return F.when(n.endswith(marker), F.substring_index(n, marker, 1)).otherwise(replaced)


def name_rule_applies(name, rules: Rules) -> Column:
    n = _col(name)
    return F.coalesce(n.endswith(rules.footnote_marker) | n.isin(list(rules.name_fixes)), F.lit(False))
