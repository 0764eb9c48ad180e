"""The example in the subpackage's README runs."""

import re
from pathlib import Path

from riskloom import llm
from riskloom.llm import queries
from tests.llm.corpus import DOCS_SCHEMA, generate_text


def test_readme_example_packs_only_clean_deduplicated_documents(spark, frame, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    tokenizer_path = queries.tokenizer_file(spark, queries.TOKENIZER_FILE).path
    patched_example = re.sub(r'"(crawl|corpus|train)/', rf'"{tmp_path}/\1/', example)
    texts = [generate_text(0, 30), generate_text(0, 30), "short", generate_text(1, 30)]
    pages = [
        (doc_id, text, "https://example.org/") for doc_id, text in enumerate(texts)
    ]
    frame(pages, f"{DOCS_SCHEMA}, url string").write.parquet(
        f"{tmp_path}/crawl/2024-06"
    )

    exec(
        patched_example.replace("tokenizer.json", tokenizer_path).replace(
            "=4096", "=2"
        ),
        {"spark": spark},
    )
    (sequence,) = spark.read.parquet(f"{tmp_path}/train").collect()
    assert sorted(sequence.doc_ids) == [1, 3]
