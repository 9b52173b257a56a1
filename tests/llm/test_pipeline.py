"""The pipeline on planted cases, and every job on tables with next to nothing in them."""

import pytest

import corpus_pipeline
from shutterwatch.llm import queries
from shutterwatch.llm.frames import stored
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    make_dirty_documents,
    write_corpus,
)
from tests.support import collect_as_dict

JOBS = [
    queries.license_scan,
    queries.url_verdicts,
    queries.jaccard_groups,
    queries.token_id_files,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.substring_dedup,
    corpus_pipeline.run,
]

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 30)
CLEAN_TEXTS = {n: generate_text(n, 200) for n in range(30)} | {
    30: f"{generate_text(30, 200)} {PASSAGE}"
}
INJECTED_BAD_TEXTS = {
    40: generate_text(40, 200).upper().replace(" ", "!! "),
    41: CLEAN_TEXTS[1],
    42: replace_random_words(CLEAN_TEXTS[2], 1, 2),
    43: f"{PASSAGE}\n{generate_text(43, 200)}",
    44: f"{generate_text(44, 200)} {ITEM}",
}
TEXTS = CLEAN_TEXTS | INJECTED_BAD_TEXTS | dict(enumerate(EDGE_CASE_TEXTS, start=50))


def test_each_stage_takes_out_its_own_cases_and_nothing_else(spark, tmp_path):
    data_dir = write_corpus(tmp_path, TEXTS, {1: ITEM})
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    columns = docs.dtypes
    shortened = TEXTS | {43: generate_text(43, 200)}
    survivors = [
        ([41, 42, 43, 44], TEXTS),
        ([43, 44], TEXTS),
        ([43, 44], shortened),
        ([43], shortened),
    ]
    for (_, stage), (planted, texts) in zip(corpus_pipeline.STAGES, survivors):
        docs = stored(stage(spark, docs, data_dir))
        assert docs.dtypes == columns
        assert collect_as_dict(docs, "doc_id", "text", "n_chars") == {
            n: (texts[n], len(texts[n])) for n in [*CLEAN_TEXTS, *planted]
        }

    ids = brute_force.encode_texts(
        collect_as_dict(docs, "doc_id", "text"), "word_bpe_49k.json", 0
    )
    packed = collect_as_dict(
        corpus_pipeline.run(spark, data_dir), "doc_id", "ids_crc32"
    )
    assert packed == {doc_id: brute_force.ids_crc32(own) for doc_id, own in ids.items()}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_takes_untidy_rows(spark, tmp_path, run_with_other_cases, name):
    data_dir = write_corpus(tmp_path, items={1: ITEM})
    docs = make_dirty_documents(spark, TEXTS)
    result = run_with_other_cases(
        lambda name: stored(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir))
    )
    assert CLEAN_TEXTS.keys() <= {
        row.doc_id for row in result.select("doc_id").collect()
    }
    assert name == corpus_pipeline.STAGES[-1][0] or result.columns == docs.columns


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("n_rows", [0, 2])
def test_jobs_on_empty_tables_and_on_nulls_alone(
    spark, tmp_path_factory, run_with_other_cases, n_rows, job
):
    folder = tmp_path_factory.mktemp("corpora")

    def count(n_rows, job):
        own = folder / f"{job.__name__}-{n_rows}"
        nulls = dict.fromkeys(range(n_rows))
        own.mkdir()
        return len(job(spark, write_corpus(own, nulls, nulls, nulls, nulls)).collect())

    assert run_with_other_cases(count) == (0 if job is corpus_pipeline.run else n_rows)


def test_a_null_text_has_the_digest_of_no_words(spark, tmp_path):
    result = queries.substring_dedup(
        spark, write_corpus(tmp_path, enumerate(EDGE_CASE_TEXTS))
    )
    expected = [
        brute_force.sha256(" ".join(brute_force.words(text)))
        for text in EDGE_CASE_TEXTS
    ]
    assert collect_as_dict(result, "doc_id", "kept_sha256") == dict(enumerate(expected))
