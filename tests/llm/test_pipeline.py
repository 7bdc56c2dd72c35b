from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import PIPELINE_STAGES, run
from quotelake.llm.corpus import DOCUMENT_SCHEMA, LABEL_SCHEMA, read_documents
from tests.builders import arrow_table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    document_table,
    write_input_tables,
    encode_text,
    edge_case_rows,
    words_of,
)
from tests.llm.test_near_dedup import brute_force_components


def test_each_stage_processes_previous_stage_output(spark, sample_tables, tmp_path):
    labels = pq.read_table(sample_tables / "sf0.01" / "labels.parquet")
    edge_cases = document_table(
        [(n and n % 1000 + 5000, text) for n, text in edge_case_rows()]
    )
    sample = pq.read_table(
        sample_tables / "sf0.01" / "documents.parquet", schema=edge_cases.schema
    )
    data_dir = write_input_tables(
        tmp_path, documents=pa.concat_tables([sample, edge_cases]), labels=labels
    )

    df, outputs = read_documents(spark, data_dir), []
    for name, stage in PIPELINE_STAGES:
        input_df = df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit(0)))
        stage(spark, input_df, data_dir).write.parquet(str(tmp_path / name))
        outputs.append(df := spark.read.parquet(str(tmp_path / name)))
    assert all(dict(output.dtypes) == DOCUMENT_SCHEMA for output in outputs[:-1])
    filtered, exact_deduped, near_deduped, mixed = (
        collect_rows(o.select("doc_id", "text")) for o in outputs[:-1]
    )

    confusion = Counter(
        (row["toxic"], row["doc_id"] in dict(filtered)) for row in labels.to_pylist()
    )
    assert (
        confusion[1, True] < 0.1 * confusion[1, False]
        and confusion[0, False] < 0.01 * confusion[0, True]
    )
    assert sorted(text or "" for _, text in exact_deduped) == sorted(
        {text or "" for _, text in filtered}
    )
    assert set(near_deduped) < set(exact_deduped) < set(filtered)
    assert dict(near_deduped).keys() == {
        row[2] for row in brute_force_components(exact_deduped, 80)
    }
    words_before, words_after = (
        sum(len(words_of(text)) for _, text in rows) for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    assert df.groupBy().sum("length").first()[0] == sum(
        len(encode_text(text, 1)) for _, text in mixed
    )
    assert_same_rows(run(spark, data_dir), df)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, documents=document_table([]), labels=arrow_table(LABEL_SCHEMA, [])
    )
    assert run(spark, data_dir).count() == 0
