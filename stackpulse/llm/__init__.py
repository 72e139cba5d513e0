"""Operators for preparing large text corpora: near-duplicates, quality, secrets,
mixing, tokens, fingerprints, language-model scores, web-archive derivatives, source
comparison and clustering."""
