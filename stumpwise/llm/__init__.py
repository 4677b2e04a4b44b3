"""Preparation of text corpora for training language models.

Each module holds one operator over plain DataFrames (addresses, decontamination, page
text, chat examples, language, packing, language-model scores, near copies, quality,
personal data). ``queries`` applies them to the stored tables with their usual settings.
"""
