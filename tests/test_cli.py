"""End-to-end CLI tests, from ingesting a dump directory to running a query."""

from tests.comparing import assert_same_rows
from tests.samples import records, write_dump
from threadloom import Dataset
from threadloom.cli import main


def test_cli_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        return "".join(capsys.readouterr())

    dumps_dir = tmp_path / "dumps"
    dataset_dir = tmp_path / "dataset"
    communities_file = tmp_path / "names.txt"
    for name in ("kites", "tea"):
        write_dump(dumps_dir / f"{name}_submissions.zst", records(name, 2))
        write_dump(dumps_dir / f"{name}_comments.zst", records(name, 3))
    communities_file.write_text("tea\n")

    assert "ok" in run_cli("check", dumps_dir, "--lines")
    run_cli("build", dataset_dir, dumps_dir)
    assert "3 rows" in run_cli(
        "load",
        dataset_dir,
        dumps_dir,
        "--comments",
        "--communities",
        f"@{communities_file}",
    )
    assert "refused" in run_cli("sync", dataset_dir, dumps_dir, exit_code=2)
    assert "3 repeated rows" in run_cli("repair", dataset_dir, "--comments")
    assert "n_distinct" in run_cli("index", dataset_dir)
    query = "SELECT 'n=' || count(*) FROM comments WHERE subreddit = :name AND score >= :least"
    assert "n=2" in run_cli(
        "sql", dataset_dir, query, "--set", "name=tea", "--set", "least=1"
    )
    assert "comments: 6 rows in 1 folder" in run_cli("status", dataset_dir)

    # Simulate a failed download.
    write_dump(dumps_dir / "bad_comments.zst", b"<html>")
    assert "bad_comments.zst" in run_cli("check", dumps_dir, exit_code=1)


def test_watch_and_upsert(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    dataset_dir = str(tmp_path / "dataset")
    write_dump(inbox_dir / "tea_comments.zst", records("tea", 2))
    recrawl_path = write_dump(tmp_path / "tea_comments.zst", records("tea", 1, score=9))
    assert (
        main(
            [
                "watch",
                dataset_dir,
                str(inbox_dir),
                "--comments",
                f"--checkpoint={tmp_path}/seen",
            ]
        )
        == 0
    )
    assert main(["upsert", dataset_dir, str(recrawl_path), "--comments"]) == 0
    assert_same_rows(
        Dataset(spark, dataset_dir).read("comments").select("score"), [(9,), (1,)]
    )
