"""Landing zone jobs on a folder written here, and streams compared with their batch versions."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from sheenlab.operators.cleaning import clean_table
from sheenlab.sources.tables import read_csv, read_input, read_large_csv, write_csv
from sheenlab.streaming import landing, reviews

# A made-up review export with deliberately broken rows (wrong field counts, bad values).
REVIEWS_CSV = (
    'review_id,author_id,rating,submission_time,review_text,product_id\r\n'
    '1,a1,5,2024-01-02 03:04:05,"Love it,\r\nreally",P1\r\n'
    '2,a2,x,2024-13-40 00:00:00,"say ""hi""",P2\r\n'
    ',,,,,\r\n'
    '3,a3,4,2024-01-02 03:04:05,"",P3\r\n'
    '4,a4,4,2024-01-02 03:04:05,too,many,fields\r\n'
    '5,a5\r\n'
    ',,,,,,extra\r\n'
    ',,,,,,\r\n'
)
PRODUCTS_CSV = "product_id,primary_category\nP1,Skincare\nP2,Makeup\n"


def _write(root, rel, text, mtime=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


@pytest.fixture
def zone_root(tmp_path):
    root = str(tmp_path / "zones")
    now = time.time() - 1000
    _write(root, "landing/shop/reviews_0-250.csv", REVIEWS_CSV, now)
    _write(root, "landing/shop/product_info.csv", PRODUCTS_CSV, now + 1)
    _write(root, "landing/shop/a-b.csv", "x\n1\n", now + 2)
    _write(root, "landing/shop/a_b.csv", "x\n2\n", now + 3)
    _write(root, "landing/shop/notes.txt", "not csv", now + 4)
    _write(root, "landing/shop/OLD.CSV", "x\n1\n", now + 5)
    _write(root, "landing/shop/_partial.csv", "x\n1\n", now + 6)
    _write(root, "landing/shop/empty.csv", "", now + 7)
    _write(root, "landing/shop/archive/reviews_2020.csv", "x\n1\n", now + 8)
    return root


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up texts with CSV-hostile content.
    rows = [("P1", None), ("P2", ""), ("P3", " lead, trail "), ("P4", 'say "hi"\nnew\r\nline'), ("P5", "naïve 😍"), (None, "x")]
    df = spark.createDataFrame(rows, "product_id string, review_text string")
    write_csv(df, str(tmp_path / "out"))
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), "product_id string, review_text string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_tasks_share_a_csv_file_with_line_breaks_in_fields(spark, tmp_path):
    # Made-up texts: blocks of 200 bytes begin inside quotes, between line breaks and in the middle of long records.
    texts = [None, "", 'say "hi"\nnew\r\nline', "\n\n", '"', ",", " a ", "naïve 😍", "long\n" * 30, '",\n"', "end\n", "\r\n"]
    rows = [(i, texts[i % len(texts)], texts[i // len(texts) % len(texts)]) for i in range(150)]
    write_csv(spark.createDataFrame(rows, "i int, a string, b string"), str(tmp_path / "out"), single_file=True)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        back = read_large_csv(spark, str(tmp_path / "out"), "i int, a string, b string")
        assert sorted(map(tuple, back.collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def _stage(df, order, folder, parts=4):
    df.repartitionByRange(parts, F.col(order).asc_nulls_first()).write.parquet(folder)
    files = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    start = time.time() - 100
    for i, p in enumerate(files):
        os.utime(os.path.join(folder, p), (start + i, start + i))
    return folder


def _stream(spark, df, order, folder):
    _stage(df, order, folder)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _norm(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _multiset(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_stream_clean_equals_batch_and_resumes(spark, odd, tmp_path):
    source = read_input(spark, odd, "product_reviews")
    stream = _stream(spark, source, "loaded_at", str(tmp_path / "src"))
    out, ckpt = str(tmp_path / "trusted"), str(tmp_path / "ckpt")
    reviews.start_clean_reviews(stream, out, ckpt)
    first = _multiset(reviews.clean_reviews_table(spark, out))
    assert first == _multiset(clean_table(source))
    reviews.start_clean_reviews(spark.readStream.schema(source.schema).parquet(str(tmp_path / "src")), out, ckpt)
    assert _multiset(reviews.clean_reviews_table(spark, out)) == first


def test_stream_daily_counts_and_sentiment(spark, odd, tmp_path):
    from sheenlab.plans.reviews import skincare_sentiment_totals

    source = read_input(spark, odd, "product_reviews")
    reviews.start_daily_counts(_stream(spark, source, "loaded_at", str(tmp_path / "s")), str(tmp_path / "c"), str(tmp_path / "l"), str(tmp_path / "k"))
    counts = reviews.daily_counts(spark, str(tmp_path / "c"))
    usable = source.where("product_id IS NOT NULL AND submission_time IS NOT NULL AND loaded_at IS NOT NULL")
    assert counts.agg(F.sum("n_reviews") + F.sum("n_late")).first()[0] == usable.count()
    assert counts.agg(F.sum("n_late")).first()[0] == spark.read.parquet(str(tmp_path / "l")).count()
    products = read_input(spark, odd, "product_info")
    reviews.start_mart_sentiment(_stream(spark, source, "loaded_at", str(tmp_path / "s2")), products, str(tmp_path / "t"), str(tmp_path / "tk"))
    assert tuple(reviews.mart_sentiment_totals(spark, str(tmp_path / "t")).first()) == tuple(skincare_sentiment_totals(spark, odd).first())


def _stage_more(df, order, folder, start_index):
    """Write more ordered files into a stream's source folder, newer than the ones already there."""
    tmp = folder + f"_part{start_index}"
    df.repartitionByRange(2, F.col(order).asc_nulls_first()).write.parquet(tmp)
    files = sorted(p for p in os.listdir(tmp) if p.startswith("part-"))
    base = time.time() - 50 + start_index * 10
    import shutil

    for i, p in enumerate(files):
        target = os.path.join(folder, f"part-9{start_index}{i:03d}.parquet")
        shutil.copyfile(os.path.join(tmp, p), target)
        os.utime(target, (base + i, base + i))


def test_a_stream_batch_adds_one_small_file_to_each_day(spark, tmp_path):
    from sheenlab.streaming.common import write_unseen

    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        rows = spark.range(400).selectExpr("cast(id as string) as row_digest", "cast(id % 5 as string) as load_day")
        write_unseen(rows, f"{tmp_path}/rows", 0)
    finally:
        spark.conf.unset(setting)
    assert len(list(tmp_path.glob("rows/load_day=*/batch_id=0/*.parquet"))) == 5
