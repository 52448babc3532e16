"""Main-text extraction from HTML: boosted trees score DOM nodes, and a decoder assigns labels."""

from pennytrail.llm.extraction.extractor import Extractor, ExtractorTrainer

__all__ = ["Extractor", "ExtractorTrainer"]
