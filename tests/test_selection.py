"""Tests for dump file discovery, classification and selection."""

import glob
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from tests.samples import make_df, write_dump
from threadloom import DumpFiles
from threadloom.errors import MissingDump, UnexpectedDumpError
from threadloom.filesystem import qualify_paths
from threadloom.plans import batches, selection
from threadloom.sources.listing import list_files

PATHS = [
    "top.zst",
    "a/vol01/_x_comments.zst",
    "a/vol01/.y_comments.zst",
    "a/vol01/b_comments.zst",
    "a/vol01/B_comments.ZST",
    "a/vol01/n+(1)_submissions.zst",
    "a/vol001/m_comments.zst",
    "a/.old/m_comments.zst",
    "c/vol02/deep/🙂_comments.zst",
]
PATTERNS = [
    ["*.zst"],
    ["*/*/*_comments.zst", "a/vol01/b*"],
    ["*/vol??/*", "nowhere/*/*"],
    ["a/*/[a-m]*", "a/vol01/.*"],
    ["a/vol01/[!a-m]*.zst", "a/*/n+(1)*"],
    ["**/?_comments.zst"],
    ["c/**"],
]


def listing(spark, paths):
    return make_df(spark, "dump_files", [(path, 1, 0) for path in paths])


@pytest.mark.parametrize("patterns", PATTERNS, ids=" ".join)
def test_file_matching_and_listing_follow_shell_glob_semantics(
    spark, tmp_path, patterns
):
    for path in PATHS:
        write_dump(tmp_path / path, path.encode())
    expected_paths = {
        f for p in patterns for f in glob.glob(p, root_dir=tmp_path, recursive=True)
    }
    expected_paths &= set(PATHS)
    assert expected_paths
    assert_same_rows(
        selection.match_files(listing(spark, PATHS), patterns).select("file"),
        zip(expected_paths),
    )
    files_df = list_files(spark, [f"{tmp_path}/{pattern}" for pattern in patterns])
    expected_sizes = [
        (f"{tmp_path}/{path}", len(path.encode())) for path in expected_paths
    ]
    assert_same_rows(files_df.select("file", "size_bytes"), expected_sizes)


def test_lists_wide_directory_tree_in_multiple_passes(spark, tmp_path):
    paths = [
        write_dump(tmp_path / f"{n % 12}/{n}/a_comments.zst", b"") for n in range(40)
    ]
    assert_same_rows(
        list_files(spark, [str(tmp_path)]).select("file"), zip(map(str, paths))
    )


def test_glob_supports_brace_expansion(spark):
    matched_df = selection.match_files(
        listing(spark, PATHS), ["a/*/{b,n*}_{submissions,comments}.zst"]
    )
    assert {row.file for row in matched_df.collect()} == {PATHS[3], PATHS[5]}


def test_find_deduplicates_equivalent_paths_and_rejects_missing_file(spark, tmp_path):
    path = write_dump(tmp_path / "a_comments.zst", ["{}"])
    dumps = DumpFiles.find(spark, path, f"file://{path}", tmp_path, tmp_path / "*")
    assert [row.file for row in dumps.files.collect()] == [str(path)]
    with pytest.raises(MissingDump, match="b_comments.zst"):
        DumpFiles.find(spark, path, tmp_path / "b_comments.zst")


def test_paths_are_normalized(spark):
    equivalent_paths = [
        "/a/b*",
        "/a//./b*/",
        "/a/c/../b*",
        "file:/a/b*",
        "file:///a/b*",
    ]
    assert set(qualify_paths(spark, equivalent_paths)) == {"/a/b*"}
    assert qualify_paths(spark, ["./a", "../b"]) == [
        f"{Path.cwd()}/a",
        str(Path.cwd().parent / "b"),
    ]


def test_strict_classification_error_includes_file_name(spark):
    files_df = listing(spark, ["d/a_b_comments.zst", "_comments.zst"])
    classified_df = selection.classify_files(files_df, expect=["comments"])
    assert_same_rows(classified_df.select("subreddit"), [("a_b",), ("",)])
    with pytest.raises(UnexpectedDumpError, match="_comments.zst"):
        selection.classify_files(files_df, expect=["submissions"])
    with pytest.raises(UnexpectedDumpError, match="notes.zst"):
        selection.classify_files(
            listing(spark, ["notes.zst"]), expect=["submissions", "comments"]
        )


def test_strict_list_resolution_rejects_missing_dump(spark):
    lists_df = make_df(spark, "community_lists", [("mine", "a")])
    with pytest.raises(MissingDump, match="a of list mine has no submissions"):
        selection.resolve_lists(
            lists_df, listing(spark, ["a_comments.zst"]), strict=True
        )


@pytest.mark.parametrize("part", [None, "12:15", "2:", "::2", "1:0"])
@pytest.mark.parametrize("every", [False, True])
def test_slices_follow_python_semantics(spark, part, every):
    names = [f"c{number:02d}" for number in range(20)]
    paths = [
        f"d/{name}_{kind}.zst" for name in names for kind in ("comments", "submissions")
    ]
    dumps = DumpFiles(listing(spark, paths))
    selected = selection.select_community_dumps(
        dumps, "comments", "*" if every else names, part
    )
    expected = [
        (f"d/{name}_comments.zst",) for name in names[selection.parse_slice(part)]
    ]
    assert_same_rows(selected.files.select("file"), expected)


@pytest.mark.parametrize("part", ["3", "-1:", "::0", "1:2:3:4", "a:b"])
def test_rejects_invalid_slices(part):
    with pytest.raises(ValueError):
        selection.parse_slice(part)


def test_batch_assignment_is_identical_for_small_and_large_listings(spark, as_if_large):
    files_df = listing(
        spark, [f"{n:02d}_{kind}.zst" for n in range(30) for kind in batches.LOAD_ORDER]
    )
    batch_sizes = {"comments": 4, "submissions": 7}
    expected = [
        (f"{n:02d}_{kind}.zst", 1, kind, n // size + 1)
        for n in range(30)
        for kind, size in batch_sizes.items()
    ]
    for file_count in (60, 10**9):
        assert_same_rows(
            batches.assign_batch_numbers(files_df, batch_sizes, file_count), expected
        )
