"""Fields that nobody declared become columns, whatever the order in which they turn up."""

import json

from tierlake.plans.open_loads import field_report, load_open_exports
from tierlake.plans.warehouse import scratch_database

# Made-up exports: later drops add fields and change what a field holds.
DROPS = {
    1000: [{"_id": {"$oid": "a"}, "level": 1, "at": {"$date": "2024-01-01T00:00:00Z"}, "paid": 2},
           {"_id": {"$oid": "b"}, "level": 2, "tag": "x", "nothing": None}],
    2000: [{"_id": {"$oid": "c", "new field": "né"}, "level": 3, "paid": 2.5, "ok": True, "tag": {"deep": 1}}],
    3000: [{"_id": {"$oid": "a"}, "level": "gold", "ok": False, "at": {"$date": "never"}, "tags": [1, 2]}],
}


def write(folder, drops):
    (folder / "users").mkdir(parents=True, exist_ok=True)
    for drop in drops:
        text = ",\n".join(json.dumps(d, ensure_ascii=False, separators=(",", ":")) for d in DROPS[drop])
        (folder / "users" / f"exported_at={drop}.json").write_text(f"[{text}]", encoding="utf-8")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_drop_by_drop_equals_all_at_once(spark, tmp_path):
    whole, steps = scratch_database(spark, "test"), scratch_database(spark, "test")
    write(tmp_path / "all", DROPS)
    table = load_open_exports(whole, str(tmp_path / "all"), "users")
    for drop in DROPS:
        write(tmp_path / "steps", [drop])
        load_open_exports(steps, str(tmp_path / "steps"), "users")
    load_open_exports(steps, str(tmp_path / "steps"), "users")  # nothing new
    columns = sorted(set(whole.read(table).columns) - {"document"})
    assert rows(whole.read(table).select(columns)) == rows(steps.read(table).select(columns))
    report = {r.column_name: (r.data_type, r.n_filled, r.n_distinct) for r in field_report(steps, table).collect()}
    assert report == {"id_oid": ("string", 4, 3), "id_new field": ("string", 1, 1), "level": ("string", 4, 4),
                      "at_date": ("timestamp", 1, 1), "paid": ("double", 2, 2), "ok": ("boolean", 2, 2),
                      "tag": ("string", 2, 2), "tags": ("string", 1, 1)}
    assert rows(field_report(whole, table)) == rows(field_report(steps, table))
    assert {r.level for r in steps.read(table).collect()} == {"1", "2", "3", "gold"}
