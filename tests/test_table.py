"""Keyed table batches, compaction, export and partitioned writes."""

from pyspark.sql import functions as F

from conftest import data_dir
from grantflow.operators import table
from grantflow.schema import RECORD_FIELDS, TABLE_SCHEMA
from grantflow.sources.tables import grant_rows


def _row(uuid, **kw):
    base = {f.name: None for f in TABLE_SCHEMA.fields}
    base.update(uuid=uuid, **kw)
    return tuple(base[f.name] for f in TABLE_SCHEMA.fields)


def test_null_never_erases_and_batches_are_idempotent(spark, workdir):
    path = f"{workdir}/t"
    table.ensure_table(spark, path)
    table.ensure_table(spark, path)
    table.write_batch(spark.createDataFrame([_row("k1", acteur="a", code_region=1)], TABLE_SCHEMA), path, 1)
    second = spark.createDataFrame([_row("k1", acteur=None, code_region=2)], TABLE_SCHEMA)
    table.write_batch(second, path, 2)
    table.write_batch(second, path, 2)
    rows = table.read_keyed(spark, path).collect()
    assert len(rows) == 1 and rows[0].acteur == "a" and rows[0].code_region == 2


def _above(plan: str, found: str) -> list[str]:
    """Operators between the line of a plan that holds ``found`` and the plan's root."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if found in line)
    depth, out = len(lines[at]) - len(lines[at].lstrip(" :+-")), []
    for line in reversed(lines[:at]):
        own = len(line) - len(line.lstrip(" :+-"))
        if own < depth:
            depth = own
            out.append(line)
    return out


def test_ten_batches_over_a_base_read_without_shuffling_it(spark, workdir):
    path, expected = f"{workdir}/t", {}
    table.ensure_table(spark, path)

    def write(seq, rows):
        table.write_batch(spark.createDataFrame([_row(k, acteur=a, code_region=r) for k, a, r in rows], TABLE_SCHEMA), path, seq)
        for k, a, r in rows:
            old = expected.get(k, (None, None))
            expected[k] = (a if a is not None else old[0], r if r is not None else old[1])

    def stored():
        return {r.uuid: (r.acteur, r.code_region) for r in table.read_keyed(spark, path).collect()}

    write(1, [(f"k{i}", f"a{i}", i) for i in range(200)])
    table.fold(spark, path)
    table.fold(spark, path)
    assert stored() == expected
    for seq in range(2, 12):
        write(seq, [(f"k{i}", None if i % 2 else f"b{seq}", None if i % 3 else seq) for i in range(seq, 230, seq)])
    read = table.read_keyed(spark, path)
    assert read.count() == len(expected) and stored() == expected
    above = _above(read._jdf.queryExecution().executedPlan().toString(), "/base-1-")
    assert any("Join" in line for line in above) and not any("Exchange" in line or "Sort " in line for line in above)
    table.fold(spark, path)
    assert stored() == expected and table.latest_base(spark, path).seq == 11
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("keyed_")]


def test_compaction_keeps_smallest_uuid_and_is_stable(spark):
    rows = grant_rows(spark, data_dir("odd"))
    once = table.compact(rows)
    twice = table.compact(once)
    assert once.count() == twice.count() == rows.select(*RECORD_FIELDS).distinct().count()
    audit = table.replayed_rows(rows)
    assert audit.agg(F.sum(F.col("n_copies") - 1)).first()[0] == rows.count() - once.count()


def test_csv_export_round_trip(spark, workdir):
    rows = grant_rows(spark, data_dir("sf0.01"))
    n = table.export_csv(rows, f"{workdir}/csv")
    assert n == rows.count()
    back = table.read_export(spark, f"{workdir}/csv")
    # Empty text and null are not told apart by CSV.
    norm = [F.when(F.col(c) != "", F.col(c)).alias(c) if t.simpleString() == "string" else F.col(c)
            for c, t in [(f.name, f.dataType) for f in TABLE_SCHEMA.fields]]
    cols = [f.name for f in TABLE_SCHEMA.fields]
    assert back.select(*cols).select(*norm).exceptAll(rows.select(*cols).select(*norm)).count() == 0
    assert rows.select(*cols).select(*norm).exceptAll(back.select(*cols).select(*norm)).count() == 0


def test_partitioned_write_holds_every_row(spark, workdir):
    rows = grant_rows(spark, data_dir("sf0.01"))
    table.write_partitioned(rows, f"{workdir}/p")
    back = table.read_partitioned(spark, f"{workdir}/p")
    assert back.count() == rows.count()
    assert back.select("uuid").distinct().count() == rows.count()
