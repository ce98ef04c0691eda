"""Tests for token counting and token files, using the ``tokenizers`` library as the reference."""

import json
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.bpe_transducer import TextTransducer
from tallyhouse.llm.encoding import Encoder, read_tokenizer
from tallyhouse.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    document_token_counts,
    training_token_index,
)
from tallyhouse.llm.state_scan import TransitionTable
from tallyhouse.llm.token_counts import count_text_tokens, count_tokens
from tallyhouse.llm.token_files import (
    PackingConfig,
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows, generate_text, table
from tests.support import assert_same_rows, get_physical_plan

# Pre-tokenization and normalization edge cases: contractions, whitespace, case, marks, digits and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"' ' 's 'S 'r 're 'v 'l 'll 'd e l t . , ! ? -- … 7 ² ٣ é É ß İ Σ 語 한 😀 aaa ing the".split(),
    *"   \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\x00\u0301\u0338\u1112\u1161\U00011935\U00011930\U00010d50",
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def generate_edge_case_texts(count):
    rng = Random(1)
    random_chars = [
        chr(code)
        for code in rng.sample(range(0x20000), 3000)
        if not 0xD800 <= code < 0xE000
    ]
    return [
        "".join(
            rng.choices(
                EDGE_CASE_FRAGMENTS if n % 5 else random_chars, k=rng.randrange(40)
            )
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def transducer():
    return TextTransducer(read_tokenizer(COUNTING_TOKENIZER))


def reference_token_counts(texts):
    return list(
        map(len, brute_force.token_ids(list(enumerate(texts)), COUNTING_TOKENIZER))
    )


class TestCounts:
    @pytest.mark.parametrize("width", [1, 5, 64])
    def test_counts_match_reference_for_any_chunk_width(self, transducer, width):
        texts = generate_edge_case_texts(3000)
        assert count_text_tokens(
            TransitionTable(transducer), texts, width
        ).tolist() == reference_token_counts(texts)

    def test_counts_match_reference_for_single_and_concatenated_tokens(
        self, transducer
    ):
        vocabulary = json.loads(read_tokenizer(COUNTING_TOKENIZER))["model"]["vocab"]
        words = [token.removesuffix("</w>") for token in vocabulary]
        texts = (
            words
            + ["".join(Random(n).sample(words, 2)) for n in range(10_000)]
            + ["a" * n for n in range(70)]
        )
        assert count_text_tokens(
            TransitionTable(transducer), texts
        ).tolist() == reference_token_counts(texts)

    def test_counts_long_word_across_transition_table_resets(self, transducer):
        texts = ["x", generate_text(Random(2), 6000).replace(" ", ""), "y"]
        assert count_text_tokens(
            TransitionTable(transducer, max_states=10), texts, 2
        ).tolist() == reference_token_counts(texts)

    @pytest.mark.parametrize(
        "rows", [[], edge_case_rows(200_000)], ids=["empty", "odd"]
    )
    def test_counts_tokens_without_shuffle(self, spark, rows):
        result_df = count_tokens(table(spark, rows), COUNTING_TOKENIZER)
        counts = reference_token_counts([text for _, text in rows])
        assert_same_rows(
            result_df,
            [
                (n, len(brute_force.utf8(text)), count)
                for (n, text), count in zip(rows, counts)
            ],
        )
        assert "Exchange" not in get_physical_plan(result_df)

    def test_rejects_unsupported_tokenizer(self, spark):
        with pytest.raises(ValueError, match="compiled"):
            count_tokens(table(spark, []), TRAINING_TOKENIZER)

    def test_document_token_counts_on_sample_data(
        self, spark, small_dir, sample_documents
    ):
        counts = reference_token_counts([text for _, text in sample_documents])
        expected = [
            (n, len(text.encode()), count, count > 2048)
            for (n, text), count in zip(sample_documents, counts)
        ]
        assert_same_rows(document_token_counts(spark, small_dir), expected)


class TestFiles:
    @pytest.mark.parametrize("file", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
    def test_cached_word_encoding_matches_full_text_encoding(self, file):
        encoder = Encoder(read_tokenizer(file), 0)
        texts = generate_edge_case_texts(8000)
        for batch in texts[:4000], texts[4000:], [""]:
            ids, offsets = encoder.encode(pa.array(batch, pa.binary()))
            expected = brute_force.token_ids(list(enumerate(batch)), file)
            assert [
                token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
            ] == expected

    @pytest.mark.parametrize(
        "packing", [PackingConfig(2, 16, 4), PackingConfig(70_000, 1, 500)]
    )
    def test_edge_case_rows_round_trip_in_doc_id_order(
        self, spark, uncoalesced, small_batches, packing
    ):
        rows = edge_case_rows() + list(enumerate(generate_edge_case_texts(300)))
        manifest_df = write_token_files(
            table(spark, rows[::-1]), TRAINING_TOKENIZER, packing
        )
        actual_rows = read_token_files(manifest_df).orderBy("start").collect()
        decode = Tokenizer.from_str(read_tokenizer(TRAINING_TOKENIZER)).decode
        decoded = [
            (row.doc_id, decode(row.ids[:-1], skip_special_tokens=False))
            for row in actual_rows
        ]
        assert_same_rows(decoded, [(n, text or "") for n, text in rows])
        assert [row.doc_id for row in actual_rows] == [
            None,
            None,
            *sorted(n for n, _ in rows if n is not None),
        ]
        assert [row.start for row in actual_rows] == [
            0,
            *np.cumsum([row.n_tokens for row in actual_rows[:-1]]),
        ]
        assert {row.ids[-1] for row in actual_rows} == {
            packing.end_id
        } and manifest_df.count() > 1

    def test_random_access_is_zero_copy_and_only_last_sequence_is_padded(
        self, spark, tmp_path
    ):
        rows = [(n, generate_text(Random(n), 30)) for n in range(20)]
        manifest_df = write_token_files(
            table(spark, rows),
            TRAINING_TOKENIZER,
            PackingConfig(2, 50, 3),
            str(tmp_path),
        )
        (shard,) = manifest_df.collect()
        stream = [
            token
            for ids in brute_force.token_ids(rows, TRAINING_TOKENIZER)
            for token in [*ids, 2]
        ]
        reader = TokenFileReader(shard.path)
        allocated_before = pa.total_allocated_bytes()
        sequences = {
            n: reader[n] for n in Random(0).sample(range(len(reader)), len(reader))
        }
        assert pa.total_allocated_bytes() <= allocated_before and len(reader) == -(
            -len(stream) // 50
        )
        for index, (ids, mask) in sequences.items():
            expected = stream[50 * index : 50 * index + 50]
            assert (
                ids.tolist() == expected + [2] * (50 - len(expected))
                and not ids.flags.writeable
            )
            assert mask.to_pylist() == [
                position < len(expected) for position in range(50)
            ]
        assert pa.ipc.open_file(tmp_path / shard.file).schema.field(
            "input_ids"
        ).type == pa.list_(pa.uint16(), 50)

    def test_empty_table_round_trips(self, spark):
        assert (
            read_token_files(
                write_token_files(
                    table(spark, []), TRAINING_TOKENIZER, PackingConfig(2)
                )
            ).collect()
            == []
        )

    def test_training_token_index_on_sample_data(
        self, spark, small_dir, sample_documents, uncoalesced
    ):
        expected = brute_force.build_token_index(
            sorted(sample_documents), TRAINING_TOKENIZER, 2
        )
        assert_same_rows(training_token_index(spark, small_dir), expected)
