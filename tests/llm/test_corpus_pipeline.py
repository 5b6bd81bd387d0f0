"""End-to-end pipeline tests on a corpus with injected cases. All texts and addresses are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logstrata.sources.files import Location
from tests.llm.samples import prose
from tests.support import get_data_file_mtimes, collect_dicts, stopping_at

FOOTER = prose(999, 12)
CLEAN = {id_: prose(id_) for id_ in range(60)}
JUNK = {id_: prose(id_).upper().replace(" ", "!! ") for id_ in range(60, 120)}
PLANTED = {
    200: f"{prose(200)}\n{FOOTER}",
    201: f"{prose(201)}\n{FOOTER[:-1]}!",
    202: CLEAN[0],
    # Same words with different line breaks, which only document-level deduplication detects.
    203: CLEAN[1].replace("\n", " "),
    204: f"{prose(204)} jo@mail.example.org",
    205: None,
}


def write_corpus(folder: Path, texts: dict) -> str:
    ids = pa.array(texts, pa.int64())
    columns = {
        "doc_id": ids,
        "text": pa.array(texts.values(), pa.string()),
        "lang": pa.repeat("en", len(ids)),
        "source": pa.nulls(len(ids), pa.string()),
        "n_chars": pa.array(
            [text and len(text) for text in texts.values()], pa.int64()
        ),
    }
    quality = pa.array([int(id_ not in JUNK) for id_ in texts], pa.int32())
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": ids, "quality": quality}), folder / "labels.parquet"
    )
    return str(folder)


def get_stage_folder(output_dir: Path, stage: str) -> Path:
    return output_dir / json.loads((output_dir / f"{stage}.json").read_text())["folder"]


@pytest.fixture(scope="module")
def out(spark, tmp_path_factory) -> Path:
    """Return the output folder of a run that was interrupted in its second stage and resumed."""
    input_dir = write_corpus(tmp_path_factory.mktemp("corpus"), CLEAN | JUNK | PLANTED)
    output_dir = tmp_path_factory.mktemp("stages")
    with stopping_at(Location, "create_json", call=2):
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    mtimes_before = get_data_file_mtimes(
        get_stage_folder(output_dir, "quality_classifier")
    )
    corpus_pipeline.run(spark, input_dir, str(output_dir))
    assert (
        get_data_file_mtimes(get_stage_folder(output_dir, "quality_classifier"))
        == mtimes_before
    )
    return output_dir


def read_stage_texts(output_dir: Path, stage: str) -> dict:
    table = pq.read_table(get_stage_folder(output_dir, stage))
    assert table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
    assert all(row["n_chars"] == len(row["text"]) for row in table.to_pylist())
    return {row["doc_id"]: row["text"] for row in table.to_pylist()}


def test_each_stage_changes_only_targeted_documents(out):
    expected = CLEAN | PLANTED
    del expected[205]
    assert read_stage_texts(out, "quality_classifier") == expected
    del expected[202]
    expected[201] = prose(201)
    assert read_stage_texts(out, "line_dedup") == expected
    del expected[203]
    assert read_stage_texts(out, "near_dedup") == expected
    expected[204] = f"{prose(204)} [EMAIL]"
    assert read_stage_texts(out, "pii") == expected


def test_packs_only_retained_documents(out):
    segments = pq.read_table(get_stage_folder(out, "packing")).to_pylist()
    assert {segment["doc_id"] for segment in segments} == set(
        read_stage_texts(out, "pii")
    )
    assert all(
        len(segment["token_ids"]) == 4 * segment["length"] for segment in segments
    )


def test_rejects_stage_outputs_from_different_corpus(spark, out, tmp_path):
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run(spark, write_corpus(tmp_path, CLEAN), str(out))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_dicts(corpus_pipeline.run(spark, write_corpus(tmp_path, {}))) == []
