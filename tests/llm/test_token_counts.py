import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.pretokens import (
    PretokenEncoder,
    read_tokenizer,
    resolve_tokenizer_path,
)
from tallyhouse.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    read_table,
    token_counts,
)
from tallyhouse.llm.texts import TextBatch
from tallyhouse.llm.token_counts import count_tokens
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0\u2028\u3000.,'<|>_aAs1²éİΣß\u0301\u0338\u0958\u212a漢😀\x00",
    *["'s", "'LL", "the", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    texts = [text or "" for _, text in rows]
    counts = map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    return [
        (row[0], len(text.encode()), n, n > 1024)
        for row, text, n in zip(rows, texts, counts)
    ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_token_ids_match_reference_tokenizer_when_cache_overflows(name):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = PretokenEncoder(
        read_tokenizer(resolve_tokenizer_path(name)), capacity=500
    )
    alphabets = [EDGE_CASE_FRAGMENTS, [*map(chr, range(0x600)), *" " * 400]]
    for alphabet in alphabets * 150:
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(40)
        ]
        token_ids, offsets = encoder.token_ids(TextBatch(pa.array(texts)))
        for text, actual_ids in zip(texts, np.split(token_ids, offsets[1:-1])):
            assert (
                actual_ids.tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            ), repr(text)


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="independently"):
        read_tokenizer(str(tmp_path / "prefixed.json"))


def test_corpus_counts_match_reference_tokenizer_without_shuffle(spark, small_data):
    counts_df = token_counts(spark, small_data)
    assert_same_rows(
        counts_df,
        reference_token_counts(
            collect_rows(read_table(spark, small_data)[["doc_id", "text"]])
        ),
    )
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("table_size", [0, 50])
def test_handles_edge_case_rows_regardless_of_lookup_table_size(spark, table_size):
    rows = [
        *EDGE_CASE_ROWS,
        (9, " a" * 1024),
        (10, " a" * 1025),
        (11, "a<|endoftext|> b"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_tokens")
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(COUNTING_TOKENIZER), table_size=table_size
    )
    assert_same_rows(
        counts_df[["doc_id", "n_bytes", "n_tokens", "over_limit"]],
        reference_token_counts(rows),
    )
    assert preserves_conflicting_columns(counts_df)


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            count_tokens(
                documents(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
            )
        )
        == []
    )
