"""Texts of scripts without spaces have comparable fingerprints."""

from skymart.llm.fingerprints import fingerprints


def test_a_japanese_text_resembles_its_edited_copy(spark):
    letters = [chr(0x4E00 + 37 * k % 2000) for k in range(400)]
    rows = [(1, "".join(letters[:200])), (2, "".join(letters[200:])), (3, "plain words with 漢字 inside")]
    first = {r["doc_id"]: r for r in fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}[1]
    assert first["near_edited"] > 0.4 and first["near_next"] < 0.1
