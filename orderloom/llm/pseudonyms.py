"""Format-preserving pseudonymization of personally identifiable information (PII).

Emails, phone, card, bank and social security numbers, network addresses, secrets and dates are
validated and then replaced using a keyed permutation. Card numbers and dates remain valid, so the
text still reads naturally. The mapping is deterministic across documents without a shuffle or
lookup table, and distinct values get distinct pseudonyms.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import map_texts
from orderloom.llm.feistel import CyclicPermutation
from orderloom.llm.private_formats import PII_FORMATS, PII_PREFILTER_PATTERN

_FINDING_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("length", pa.int64())]
)
_RESULT_TYPE = pa.struct([("text", pa.binary()), ("findings", pa.list_(_FINDING_TYPE))])


def pseudonymize(
    docs: DataFrame,
    key: str | bytes,
    text_column: str = "text",
    findings_column: str | None = "findings",
) -> DataFrame:
    """Replace PII in ``text_column`` with pseudonyms and record each replacement as a finding.

    Each finding has a ``kind``, plus a ``start`` and ``length`` in code points of the output text.
    Names and postal addresses have no format to validate and are not detected. Anyone with the key
    can reverse the replacements, so this is not anonymization.

    Null and empty texts are unchanged and have no findings. Long texts are scanned in full. All
    rows and other columns are preserved, except that an existing ``findings_column`` is
    overwritten. Pass ``findings_column=None`` to omit the findings.
    """
    result = _pseudonymize_column(F.col(text_column), CyclicPermutation(key))
    columns = {text_column: F.coalesce(result["text"].cast("string"), text_column)}
    if findings_column is not None:
        columns[findings_column] = result["findings"]
    return docs.withColumns(columns)


def depseudonymize(
    docs: DataFrame, key: str | bytes, text_column: str = "text"
) -> DataFrame:
    """Reverse :func:`pseudonymize`. Zero-padding in dates may differ from the original."""
    result = _pseudonymize_column(F.col(text_column), CyclicPermutation(key, step=-1))
    return docs.withColumn(
        text_column, F.coalesce(result["text"].cast("string"), text_column)
    )


def pseudonymize_text(
    text: str, cycle: CyclicPermutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and a (kind, start, length) tuple for each replacement."""
    may_contain_pii = re.compile(PII_PREFILTER_PATTERN).search
    segments, findings, output_offset = [], [], 0
    for line in text.splitlines(keepends=True):
        line_offset = 0
        for start, end, kind, pseudonym in (
            _find_replacements(line, cycle) if may_contain_pii(line) else ()
        ):
            segments += [line[line_offset:start], pseudonym]
            findings.append((kind, output_offset + start - line_offset, len(pseudonym)))
            output_offset = output_offset + start - line_offset + len(pseudonym)
            line_offset = end
        segments.append(line[line_offset:])
        output_offset += len(line) - line_offset
    return "".join(segments), findings


def _find_replacements(
    line: str, cycle: CyclicPermutation
) -> list[tuple[int, int, str, str]]:
    replacements = []

    def record_and_mask(match: re.Match) -> str:
        if (pseudonym := pii_format.replace(match, cycle)) is None:
            return match[0]
        replacements.append((*match.span("value"), pii_format.kind, pseudonym))
        return "\0" * len(match[0])

    for pii_format in PII_FORMATS:
        line = pii_format.pattern.sub(record_and_mask, line)
    return sorted(replacements)


def _pseudonymize_column(text: Column, cycle: CyclicPermutation) -> Column:
    """Return a struct column of pseudonymized text and findings.

    The text field is null when there are no findings, to avoid serializing unchanged text.
    """

    def pseudonymize_bytes(text: bytes) -> tuple[bytes | None, list]:
        pseudonymized, findings = pseudonymize_text(
            text.decode(errors="surrogateescape"), cycle
        )
        return (
            pseudonymized.encode(errors="surrogateescape") if findings else None
        ), findings

    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(
            texts, PII_PREFILTER_PATTERN
        ).to_pylist()
        results = [
            pseudonymize_bytes(text.as_py()) if may_contain_pii else (None, [])
            for text, may_contain_pii in zip(texts, prefilter_mask)
        ]
        return pa.array(results, _RESULT_TYPE)

    result_schema = (
        "text binary, findings array<struct<kind:string,start:long,length:long>>"
    )
    return map_texts(text, pseudonymize_batch, result_schema)
