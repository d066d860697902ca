import pytest

import corpus_pipeline
from riskloom.runtime import create_small_dataframe
from tests.llm.support import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# A fake credential.
SECRET = 'token = "0123456789abcdef0123456789abcdef"'


def corpus(spark):
    """Build clean documents 0 to 199, followed by low-quality texts, duplicates, a secret and edge cases."""
    texts = [generate_text(seed, 150) for seed in range(199)] + [
        generate_text(199, 50_000)
    ]
    texts += [
        texts[0].upper(),
        "too short",
        None,
        "",
        texts[1],
        apply_random_edits(texts[2], 1, 1),
        f"{generate_text(900, 150)} {SECRET}",
    ]
    rows = [
        (doc_id, text, "xx", "hot" if doc_id % 4 else "rare", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[3], (None, generate_text(901, 150), None, None, None)]
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA),
        "kept",
        "topic",
        "rate",
        "length",
        "findings",
        "text_key",
    )


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    docs = corpus(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    stages = corpus_pipeline.STAGES
    output_dir = f"{tmp_path}/output"
    failing_stages = [(name, lambda *_: 1 / 0) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    uncommitted_dir = tmp_path / "output" / "packing" / "_temporary"
    uncommitted_dir.mkdir(parents=True)
    packed = collect_records(corpus_pipeline.run(spark, str(tmp_path), output_dir))
    assert (
        uncommitted_dir.exists()
        and (tmp_path / "output" / "packing-2" / "_SUCCESS").exists()
    )

    stage_dfs = [spark.read.parquet(f"{output_dir}/{name}") for name, _ in stages[:-1]]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        collect_records(df, "doc_id") for df in stage_dfs
    )
    assert [row["doc_id"] for row in filtered] == [
        *sorted([*range(200), 3]),
        204,
        205,
        206,
        None,
    ]
    assert [row["doc_id"] for row in deduplicated] == [*range(200), 206, None]
    (changed,) = (
        after
        for before, after in zip(deduplicated, redacted, strict=True)
        if before != after
    )
    assert changed["text"].endswith(' token = "[REDACTED]"') and changed[
        "n_chars"
    ] == len(changed["text"])
    assert 60 < len(mixed) < 160 and all(row in redacted for row in mixed)
    assert sum(row["source"] == "rare" for row in mixed) > 0.3 * len(mixed)
    assert {row["doc_id"] for row in packed} == {row["doc_id"] for row in mixed}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, name, stage):
    assert stage(spark, create_small_dataframe(spark, [], SCHEMA), "").count() == 0
