import datetime
import os
from collections import defaultdict

import numpy as np
import pytest

from tallyflow.operators import delays, lineage, series
from tallyflow.plans import queries
from tallyflow.sources import catalog, tables
from tests.helpers import rows_of

DAY = datetime.timedelta(days=1)


def components(pairs):
    """The smallest member of each node's component."""
    label = {n: n for pair in pairs for n in pair}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def assignments(rows):
    """Per area its ``(valid_from, code, name)`` in order."""
    found = defaultdict(set)
    for r in rows:
        found[r.area_id].add((r.valid_from, r.state_code, r.state))
    return {area: sorted(steps) for area, steps in found.items()}


def region_on(steps, day):
    return next((s[1:] for s in reversed(steps) if s[0] <= day), None)


def history_by_hand(rows):
    areas, out = assignments(rows), set()
    for day in sorted({s[0] for steps in areas.values() for s in steps}):
        links = defaultdict(int)
        for steps in areas.values():
            old, new = region_on(steps, day - DAY), region_on(steps, day)
            if old:
                links[old, new] += 1
        label, groups = components(links), defaultdict(list)
        for link in links:
            groups[label[link[0]]].append(link)
        for group in groups.values():
            old, new = {a for a, _ in group}, {b for _, b in group}
            if group == [(group[0][0], group[0][0])]:
                continue
            kind = {(True, True): "redrawn", (True, False): "merged", (False, True): "split"}.get(
                (len(old) > 1, len(new) > 1), "renamed" if group[0][0][0] == group[0][1][0] else "recoded")
            out |= {(day, kind, *a, *b, links[a, b]) for a, b in group}
    return out


def series_by_hand(area_rows, count_rows):
    areas = assignments(area_rows)
    unit = components([(steps[0][1], s[1]) for steps in areas.values() for s in steps])
    changes = defaultdict(set)
    for steps in areas.values():
        for i, (day, code, _) in enumerate(steps):
            if i == 0 or steps[i - 1][1] != code:
                changes[unit[code]].add(day)
    values = {(r.state_code, r.date): r for r in count_rows}
    in_force = {day: {(region_on(steps, day) or (None,))[0] for steps in areas.values()}
                for day in {d for _, d in values}}
    out = set()
    for u, day in {(unit[c], d) for c, d in values if c in in_force[d]}:
        since, row = max(c for c in changes[u] if c <= day), []
        for measure in lineage.MEASURES:
            latest = []
            for code in (c for c in in_force[day] if c is not None and unit[c] == u):
                at = day
                while at >= since and getattr(values.get((code, at)), measure, None) is None:
                    at -= DAY
                latest.append(getattr(values[code, at], measure) if at >= since else None)
            row.append(None if None in latest else sum(latest))
        out.add((u, day, since, *row))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lineage_equals_going_through_all_days(spark, tables_root, folder):
    folder = os.path.join(tables_root, folder)
    areas, counts = (tables.read_table(spark, folder, t).collect() for t in ("district_areas", "district_counts"))
    history = queries.region_merge_history(spark, folder).collect()
    assert len(history) == len(set(history)) and set(map(tuple, history)) == history_by_hand(areas)
    found = queries.comparable_region_series(spark, folder).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == series_by_hand(areas, counts)


def test_best_delay_finds_a_planted_one():
    rng = np.random.default_rng(3)
    cases = rng.normal(size=200)
    recoveries = np.concatenate([rng.normal(size=12), cases[:-12]]) * 0.5
    assert delays.best_delay(cases, recoveries, 60, 30)[0] == 12
    assert delays.best_delay(cases * 7, recoveries, 60, 30)[0] == 12
    assert delays.best_delay(np.ones(200), recoveries, 60, 30) is None
    assert delays.best_delay(cases[:20], recoveries[:20], 60, 30) is None


def test_every_region_has_a_delay_row(spark, tables_root):
    folder = os.path.join(tables_root, "odd")
    found = queries.recovery_delay_per_region(spark, folder)
    assert found.count() == tables.region_counts(spark, folder).select("state_code").distinct().count()
    assert found.where("delay_days between 0 and 60 and correlation between -1 and 1").count() > 0


def test_stored_history_needs_no_shuffle_for_daily_changes(spark, tables_root):
    counts = tables.region_counts(spark, os.path.join(tables_root, "sf0.001"))
    for groups in (3, 5):  # the second run replaces the first
        table = catalog.store_by_region(spark, counts, "tallyflow_reports", "history_by_region_test", groups)
        enriched = series.enrich(table)
        assert "Exchange" not in enriched._jdf.queryExecution().executedPlan().toString()
        assert rows_of(enriched) == rows_of(series.enrich(counts))
