from random import Random

import pyarrow as pa

from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_corpus, generate_text, table
from threadloom.llm.decontamination import (
    PhraseSearch,
    contamination_report,
    drop_contaminated,
    find_matches,
)
from threadloom.llm.postings import PositionalIndex


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_report_matches_brute_force_across_segments_and_blocks(spark, tmp_path):
    long_text = generate_text(Random(1), 100_000)
    rows = [*make_edge_case_corpus(), (600, long_text)]
    items = [(n, text[20:130]) for n, text in rows[5:40:3] if text]
    items += [
        (7, "ONE!"),
        (7, "ab " * 12),
        (None, long_text[-90:]),
        (100, "b, a; b"),
        (8, None),
        (9, "?"),
    ]
    PositionalIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=2000
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    search = PhraseSearch(block_bytes=800)
    report = contamination_report(index, benchmark(spark, items * 2), search).collect()
    expected = [
        (
            doc_id,
            len(plain.extract_terms(text)),
            spans,
            ids,
            plain.covered_length(spans),
        )
        for (doc_id, text), (spans, ids) in zip(
            rows, plain.find_contamination(rows, items)
        )
    ]
    assert_same_rows(
        [(*r[:2], list(map(tuple, r.spans)), r.items, r.n_hit) for r in report],
        expected,
    )


def test_proximity_matches_respect_term_order_and_document_boundaries(spark):
    texts = ["x p q r", "p x q x r", "p x x q x r", "q p r", "x p q", "r x"]
    index = PositionalIndex.build(documents(spark, list(enumerate(texts))))
    matches_df = find_matches(index, benchmark(spark, [(1, "p q r")]))
    assert_same_rows(matches_df, [(0, "1", True, 1, 4), (1, "1", False, 0, 5)])


def test_drops_only_contaminated_rows(spark):
    docs = documents(spark, [(1, "P, q"), (1, "q p"), (None, "p q"), (None, None)])
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, "p q")]))
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [(1, "q p"), (None, None)])


def test_empty_tables(spark):
    assert (
        drop_contaminated(documents(spark, [(1, "p")]), benchmark(spark, [])).count()
        == 1
    )
    index = PositionalIndex.build(documents(spark, []))
    assert contamination_report(index, benchmark(spark, [(1, "p")])).collect() == []
