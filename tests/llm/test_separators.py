"""Test the separator scan on token files with known document boundaries."""

import numpy as np
import pytest

from talentlake.llm import separators
from talentlake.llm.separators import count_tokens, list_token_files
from tests.llm.corpora import make_corpus_df
from tests.support import assert_rows

FILE_SCHEMA = "path string, length bigint"

# Stored as adjacent 16-bit integers, the decoys contain the bytes of END across their token boundary.
END, DECOYS = 0x0201, (0x0100, 0x0002)


def write_tokens(path, lengths: list[int], tail_length: int, dtype: str) -> list[tuple]:
    """Write documents of the given lengths plus an optional unterminated one, and return the expected scan rows."""
    ids, expected = [], []
    for length, terminated in [
        *[(length, True) for length in lengths],
        *[(tail_length, False)] * (tail_length > 0),
    ]:
        expected.append(
            (path.name, len(expected), len(ids), length + terminated, terminated)
        )
        ids += [DECOYS[position % 2] for position in range(length)] + [END] * terminated
    np.array(ids, dtype).tofile(path)
    return expected


def replace_path_with_filename(counts_df):
    return counts_df.selectExpr(
        "substring_index(path, '/', -1)", *counts_df.columns[1:]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 8), (">u4", 7), ("<u2", 2**22)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, dtype, block_tokens
):
    monkeypatch.setattr(separators, "_SLICE_BITS", 2)
    file_specs = {
        "mixed.bin": ([0, 0, 5, 7, 0, 200, 6, 15, 1], 0),
        "cut off 100%.bin": ([3], 90),
        "no-end.bin": ([], 30),
        "empty.bin": ([], 0),
    }
    expected = [
        row
        for name, spec in file_specs.items()
        for row in write_tokens(tmp_path / name, *spec, dtype)
    ]
    assert_rows(
        replace_path_with_filename(
            count_tokens(
                list_token_files(spark, str(tmp_path)), END, dtype, block_tokens
            )
        ),
        expected,
    )


def test_handles_edge_case_file_listings(spark, tmp_path):
    path = tmp_path / "tokens.bin"
    expected = write_tokens(path, [4, 2], 0, "<u2")
    files_df = make_corpus_df(
        spark,
        [(str(path), 16), (str(path), 16), (None, 2), (str(path), None)],
        FILE_SCHEMA,
    )
    assert_rows(replace_path_with_filename(count_tokens(files_df, END)), expected)
    assert count_tokens(make_corpus_df(spark, [], FILE_SCHEMA), END).isEmpty()
    with pytest.raises(Exception, match="ends inside a token"):
        count_tokens(make_corpus_df(spark, [(str(path), 15)], FILE_SCHEMA), END)
    with pytest.raises(ValueError, match="must fit dtype"):
        count_tokens(files_df, 70_000)
