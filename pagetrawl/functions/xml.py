"""Text extraction from XML page records.

Spark's ``xpath`` functions fail the task on a malformed record and parse each record once per
field, and ``from_xml`` loses mixed content. Instead, each record is parsed once with expat, in
Arrow batches.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from xml.parsers import expat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pagetrawl.functions.arrays import slices_by_size, release_freed_memory

WHOLE_RECORD = "/"
# Limit the bytes parsed at once, because records are several times larger as Python objects.
GROUP_BYTES = 2**18

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_MULTIPLE_SPACES = re.compile(b"  +")


class Field(NamedTuple):
    """Selects the text of all elements with a given name, at any depth and with any prefix.

    :data:`WHOLE_RECORD` selects all text in the record; ``normalize_space`` behaves as in XPath.
    """

    element: str
    normalize_space: bool = False


def _normalize_space(text: str) -> bytes:
    """Collapse and trim ASCII whitespace; splitting into words would use far more memory."""
    return _MULTIPLE_SPACES.sub(
        b" ", text.encode().translate(_WHITESPACE_TO_SPACE)
    ).strip()


def _parse_record(
    record: bytes | None, fields: Sequence[Field]
) -> tuple[str | bytes | None, ...]:
    """Return the text of each field, followed by the parse error (``None`` on success)."""
    chunks: list[str] = []
    open_spans: list[list[int]] = []
    spans: dict[str, list[list[int]]] = {field.element: [] for field in fields}

    def start_element(name: str, _attributes: dict) -> None:
        open_spans.append([len(chunks)])
        local_name = name.rpartition(":")[2]
        if local_name in spans:
            spans[local_name].append(open_spans[-1])

    def extract_text(field: Field) -> str | bytes:
        text = "".join(
            ["".join(chunks[start:end]) for start, end in spans[field.element]]
        )
        return _normalize_space(text) if field.normalize_space else text

    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler = start_element
    parser.EndElementHandler = lambda _name: open_spans.pop().append(len(chunks))
    parser.CharacterDataHandler = chunks.append
    try:
        parser.Parse(record or b"", True)
    except expat.ExpatError as error:
        return *[None] * len(fields), str(error)
    spans[WHOLE_RECORD] = [[0, len(chunks)]]
    return *map(extract_text, fields), None


def element_texts(page_xml: Column | str, fields: Mapping[str, Field]) -> Column:
    """Parse a record into a struct of the named fields, with ``error`` set if it is malformed.

    External entities are never fetched.
    """
    names = [*fields, "error"]
    field_specs = list(fields.values())
    schema = pa.struct([(name, pa.string()) for name in names])

    def parse_group(records: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_record(record, field_specs) for record in records.to_pylist()],
            schema,
        )

    def parse_batch(records: pa.Array) -> pa.Array:
        encoded = records.cast(pa.large_binary())
        groups = slices_by_size(
            pc.binary_length(encoded).fill_null(0).to_numpy(), GROUP_BYTES
        )
        chunks = (parse_group(encoded[group]) for group in groups)
        texts = pa.chunked_array(chunks, schema).combine_chunks()
        release_freed_memory()
        return texts

    parse_udf = arrow_udf(parse_batch, ", ".join(f"{name} string" for name in names))
    # Mark the UDF nondeterministic, or the optimiser inlines it into filters and parses twice.
    return parse_udf.asNondeterministic()(page_xml)
