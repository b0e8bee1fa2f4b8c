"""Contact jobs against plain-Python statements of their rules."""

import json

import pytest

from tests import reference as R
from tidemark.plans import contacts as C
from tidemark.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def raw(spark, folder):
    return [(r.id, r.data) for r in read_table(spark, folder, "contacts").collect()]


def test_add_columns(spark, folder, raw):
    got = {r.id: (r.data, r.name, r.tel, r.country) for r in C.contact_add_columns(spark, folder).collect()}
    want = {i: (d, R.field_text(d, "name"), R.field_text(d, "tel"), R.field_text(d, "addr", "country")) for i, d in raw}
    assert got == want


def test_select_rename_replace_drop(spark, folder, raw):
    sel = C.contact_select_alias(spark, folder)
    assert sel.columns == ["contact_id", "contact_name", "contact_country"]
    assert C.contact_drop_columns(spark, folder).columns == ["id", "name", "tel", "country"]
    assert C.contact_rename_columns(spark, folder).columns == ["id", "name", "telephone", "country"]
    rep = {r.id for r in C.contact_replace_columns(spark, folder).collect()}
    want = {f"{i}_{R.field_text(d, 'name')}" if R.field_text(d, "name") is not None else None for i, d in raw}
    assert rep == want


def test_json_extract_inserts_country_by_position(spark, folder, raw):
    df = C.contact_json_extract(spark, folder)
    assert df.columns == ["id", "data"]
    assert {r.id: r.data for r in df.collect()} == {i: R.field_text(d, "addr", "country") for i, d in raw}


def test_tel_increment(spark, folder, raw):
    got = {r.id: r.data for r in C.contact_tel_increment(spark, folder).collect()}
    for i, d in raw:
        doc = R.load_object(d)
        if doc is None or R.json_integer(d, "tel") is None:
            assert got[i] is None, (i, d)
        else:
            doc["tel"] += 1
            assert json.loads(got[i]) == doc


def test_country_filter(spark, folder, raw):
    got = {r.id: (r.tel, r.country) for r in C.contact_country_filter(spark, folder).collect()}
    want = {}
    for i, d in raw:
        t, c = R.json_integer(d, "tel"), R.field_string(d, "addr", "country")
        if t is not None and c is not None and "China" in c:
            want[i] = (t + 1, c)
    assert got == want


def test_name_split(spark, folder, raw):
    got = sorted((r.id, r.pos, r.word) for r in C.contact_name_split(spark, folder).collect())
    want = []
    for i, d in raw:
        name = R.field_string(d, "name")
        if name is not None:
            want += [(i, p + 1, w) for p, w in enumerate(name.split("i"))]
    assert got == sorted(want)


def test_parse_lateral_and_flat_maps(spark, folder, raw):
    got = {r.id: (r.name, r.tel, r.country) for r in C.contact_parse_lateral(spark, folder).collect()}
    want = {i: (R.field_text(d, "name"), R.loose_integer(d, "tel"), R.field_text(d, "addr", "country"))
            for i, d in raw if R.load_object(d) is not None}
    assert got == want
    city = {r.id: r.city for r in C.contact_city_flat_map(spark, folder).collect()}
    assert city == {i: R.field_text(d, "addr", "city") for i, d in raw if R.load_object(d) is not None}
    rows = {r.id: r.country for r in C.contact_row_map(spark, folder).collect()}
    assert rows == {i: R.field_text(d, "addr", "country") for i, d in raw}


def _groups(raw):
    groups = {}
    for i, d in sorted(raw):
        groups.setdefault(R.field_text(d, "addr", "country"), []).append((i, R.loose_integer(d, "tel")))
    return groups


def test_country_aggregates(spark, folder, raw):
    groups = _groups(raw)
    stats = {r.country: (r.cnt, r.max_tel) for r in C.country_contact_stats(spark, folder).collect()}
    assert stats == {c: (sum(t is not None for _, t in v), max((t for _, t in v if t is not None), default=None))
                     for c, v in groups.items()}
    assert {r.country for r in C.distinct_countries(spark, folder).collect()} == set(groups)
    udaf = {r.country: (r.cnt, r.total) for r in C.country_count_sum_udaf(spark, folder).collect()}
    assert udaf == {c: (sum(t is not None for _, t in v), sum(t for _, t in v if t is not None))
                    for c, v in groups.items() if any(t is not None for _, t in v)}
    top = sorted((r.country or "", r.rank, r.tel) for r in C.country_top2_tel(spark, folder).collect())
    want = []
    for c, v in groups.items():
        vals = sorted((t for _, t in v if t), reverse=True)[:2]
        want += [(c or "", k + 1, t) for k, t in enumerate(vals)]
    assert top == sorted(want)


def test_running_and_changelog(spark, folder, raw):
    groups = _groups(raw)
    rolling = {r.id: (r.country, r.tel_sum) for r in C.country_rolling_tel_sum(spark, folder).collect()}
    want, log = {}, []
    for c, v in groups.items():
        total, cnt, mx = 0, 0, None
        for n, (i, t) in enumerate(v):
            total += t or 0
            if c is not None:
                want[i] = (c, total)
            old = (cnt, mx)
            if t is not None:
                cnt, mx = cnt + 1, t if mx is None else max(mx, t)
            if n == 0:
                log.append((i, "+I", c, cnt, mx))
            elif (cnt, mx) != old:
                log += [(i, "-U", c, *old), (i, "+U", c, cnt, mx)]
    assert rolling == want
    got = sorted(((r.id, r.op, r.country or "", r.cnt, r.max_tel) for r in
                  C.country_changelog_stats(spark, folder).collect()), key=repr)
    assert got == sorted(((i, op, c or "", n, m) for i, op, c, n, m in log), key=repr)


def test_relational_basics(spark, folder, raw):
    ids = sorted(i for i, _ in raw)
    assert sorted(r.id for r in C.contact_filter_rows(spark, folder).collect()) == [i for i in ids if i != 3]
    assert sorted(r.id for r in C.contact_limit_rows(spark, folder).collect()) == ids[:3]
    assert sorted(C.contact_sql_query(spark, folder).collect(), key=repr) == sorted(
        read_table(spark, folder, "contacts").collect(), key=repr)
    ages = read_table(spark, folder, "contact_ages").collect()
    known = dict(raw)
    want = sorted(((a.id, known[a.id], a.age) for a in ages if a.id in known), key=repr)
    got = sorted(((r.id, r.data, r.age) for r in C.contact_age_join(spark, folder).collect()), key=repr)
    assert got == want


def test_only_whole_json_texts_parse(spark):
    from tidemark.functions import json as J

    # Made-up texts: a document followed by something else is not a document.
    texts = ['{"id":1}', ' {"id":1}\n', '{"id":1} x', '{"id":1}{"id":2}', '{"id":1}]', '{"id":1},', '{"id":1}, {"id":2}', '{"id":1', "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", J.read("t", lambda doc: doc.is_object).alias("ok")).collect()
    assert [r.n for r in rows if r.ok] == [0, 1]


# Documents made up for the test: repeated keys, numbers as they may be written, the largest integer and one beyond it.
ODD = ['{"name":"a","name":"b","tel":1,"tel":2}', '{"tel":1.50}', '{"tel": 1e5,"addr":{"tel":10,"country":0.10}}', '{"tel":9223372036854775807,"addr":{"country":"China"}}',
       '{"tel":9223372036854775808}', '{"tel":-0}', '{"tel":true,"name":null}', '{"addr":{"country":["China"]}}', '{"tel":7}, 1] [', '[1]', 'null', None]


@pytest.fixture(scope="module")
def odd_documents(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd-documents"))
    spark.createDataFrame(list(enumerate(ODD)), "id BIGINT, data STRING").write.parquet(f"{folder}/contacts.parquet")
    return folder


def test_odd_documents(spark, odd_documents):
    found = {r.id: (r.name, r.tel, r.country) for r in C.contact_add_columns(spark, odd_documents).collect()}
    assert found == {k: tuple(R.field_text(t, *path) for path in (["name"], ["tel"], ["addr", "country"])) for k, t in enumerate(ODD)}
    assert found[0] == ("b", "2", None) and found[1][1] == "1.50" and found[2] == (None, "1e5", "0.10")
    raised = {r.id: r.data for r in C.contact_tel_increment(spark, odd_documents).collect()}
    assert json.loads(raised[3])["tel"] == 2 ** 63 and json.loads(raised[0]) == {"name": "b", "tel": 3} and raised[4] is None
    assert [tuple(r) for r in C.contact_country_filter(spark, odd_documents).collect()] == [(3, None, "China")]
    lateral = {r.id: (r.name, r.tel) for r in C.contact_parse_lateral(spark, odd_documents).collect()}
    assert lateral == {k: (R.field_text(t, "name"), R.loose_integer(t, "tel")) for k, t in enumerate(ODD) if R.load_object(t) is not None}


@pytest.mark.parametrize("job", [C.contact_country_filter, C.contact_add_columns, C.contact_parse_lateral, C.country_top2_tel, C.contact_row_map, C.contact_select_alias])
def test_each_document_is_parsed_once(spark, sf, job):
    plan = job(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
