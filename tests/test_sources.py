"""CSV, text and listing sources on small files written by the tests."""

from __future__ import annotations
from cinesift.sources.text import read_lines

# A made-up CSV with a quoted line break, doubled quotes, a short row, a long row,
# an all-empty row and a quoted empty field.
MALFORMED = 'id,a,b\n1,"x ""q"", y\nz",3\n2,short\n3,l,o,ng\n,,\n4,"",5\n'


def _empty_as_null(row):
    return tuple(None if v == "" else v for v in row)


def test_read_lines_keeps_blank_lines_untrimmed(spark, tmp_path):
    (tmp_path / "t.txt").write_text("a b\n\n   \n  c\n", encoding="utf-8")
    assert [r.value for r in read_lines(spark, str(tmp_path)).collect()] == ["a b", "", "   ", "  c"]


def test_shared_dir_is_fresh_and_under_the_checkpoint_folder(spark):
    from cinesift.sources.storage import shared_dir

    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    first, second = shared_dir(spark, "a b/c"), shared_dir(spark, "a b/c")
    assert first != second
    assert first.startswith(base.rstrip("/")) and "/cinesift/a_b_c-" in first


def test_materialized_reads_back_and_removes_its_folder(spark):
    from cinesift.sources.storage import materialized, path_exists

    df = spark.range(100).withColumnRenamed("id", "n")
    with materialized(df, "check") as table:
        assert table.count() == 100
        files = table.inputFiles()
        assert files
        folder = files[0].rsplit("/", 1)[0]
        assert path_exists(spark, folder)
    assert not path_exists(spark, folder)


def test_smoke_check_lists_only_the_first_names_of_a_path(spark, tmp_path):
    from cinesift.plans.bucket import smoke_check_path

    for i in range(30):
        (tmp_path / f"f{i:02d}").write_text("x")
    (tmp_path / "below").mkdir()
    (tmp_path / "below" / "deeper").write_text("x")
    row = smoke_check_path(spark, str(tmp_path), k=4).first()
    assert row["total"] == 15 and len(set(row["first_files"])) == 4
    assert set(row["first_files"]) <= {p.name for p in tmp_path.iterdir()}
    assert len(smoke_check_path(spark, str(tmp_path), k=100).first()["first_files"]) == 31
    assert smoke_check_path(spark, str(tmp_path / "missing")).first()["first_files"] == []
