"""Read and write WARC files (ISO 28500) in which each record is a separate gzip member."""

from aisleflow.llm.warc.reader import read_warc, resolve_revisits
from aisleflow.llm.warc.writer import PAGE_ID, payload_digest, write_warc

__all__ = ["PAGE_ID", "payload_digest", "read_warc", "resolve_revisits", "write_warc"]
