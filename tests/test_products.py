"""Products put together from several tables and files, against a plain reading. All files are made up for the tests."""

import datetime
import random

from rankclean.plans import products

BLANKS = ["", " ", "　"]


def as_files(spark, texts):
    rows = [(i, f"/in/{i}.csv", f"r{i % 2}", datetime.datetime(2026, 1, 1 + day), len(text.encode()), bytearray(text.encode()))
            for i, (day, text) in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id long, path string, report string, modified timestamp, length long, content binary")


def random_exports(n=12, seed=5):
    """Files of one to three tables, as text and as (header, rows) lists."""
    rng, texts, tables = random.Random(seed), [], []
    headers = [["排名", "商品", "商品链接", "佣金比例", "周销量"], ["商品", "商品链接", "品牌", "商品分类", "直播销售额"],
               ["排名", "商品", "佣金比例", "周销量", "品牌"]]
    for _ in range(n):
        own, lines = [], []
        for header in rng.sample(headers, rng.randint(1, 3)):
            rows = []
            for _ in range(rng.randint(1, 6)):
                link = f"http://x/{rng.randint(1, 5)}" + rng.choice(["", "?a=1", "?b?c"])
                cells = [rng.choice(BLANKS + [f"{h}{rng.randint(1, 9)}", f"{rng.randint(1, 9)}w"]) for h in header]
                cells[0] = "x"
                rows.append([rng.choice([link, link, " "]) if h == "商品链接" else c.strip() for h, c in zip(header, cells)])
            lines += [f"某{rng.choice('榜库')}", ",".join(header), *(",".join(row) for row in rows)]
            own.append((header, [[c.strip() for c in row] for row in rows]))
        texts.append((rng.randint(0, 3), "\n".join(lines)))
        tables.append(own)
    return texts, tables


def test_tables_of_a_file_join_by_product(spark):
    texts, tables = random_exports()
    expected = {}
    for i, own in enumerate(tables):
        for t, (header, rows) in enumerate(own):
            for row in rows:
                fields = dict(zip(header, row))
                if product := fields.get("商品链接", "").split("?")[0].strip():
                    seen, merged = expected.setdefault((i, f"r{i % 2}", product), (set(), {}))
                    seen.add(t)
                    for name, value in fields.items():
                        if value:
                            merged.setdefault(name, value)
    found = {(r.file_id, r.report, r.product): (r.n_tables, r.fields) for r in products.combine_tables(as_files(spark, texts)).collect()}
    assert len(found) > 30 and found == {key: (len(seen), merged) for key, (seen, merged) in expected.items()}


def test_newest_value_wins_whatever_the_order_of_files(spark):
    head = "排名,商品,商品链接,佣金比例,周销量\n"
    texts = [(2, head + "1,new,http://a?x,,5w\n2,later row,http://a,,6w\n"), (1, head + "1,old,http://a,20%,1w\n1,b,http://b,abc,\n3,none,,1%,1\n"),
             (2, head + "9,newest,http://a?y,,abc\n"), (3, "hello")]
    files = as_files(spark, texts)
    expected = {
        "http://a": (3, 2, 3, {"排名": "9", "name": "newest", "商品链接": "http://a?y", "佣金比例": "20%", "周销量": "abc"},
                     {"佣金比例_filter": 0.2, "周销量_filter": None}),
        "http://b": (1, 2, 2, {"排名": "1", "name": "b", "商品链接": "http://b", "佣金比例": "abc"}, {"佣金比例_filter": None})}
    for order in (files, files.orderBy("modified"), files.orderBy("file_id", ascending=False)):
        rows = products.merge_products(order, {"商品": "name"}).collect()
        assert {r["product"]: (r.n_files, r.first_seen.day, r.last_seen.day, r.fields, r.helpers) for r in rows} == expected
