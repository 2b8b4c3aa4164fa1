"""Preparing text for training language models, as Spark jobs.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
further columns) and returns one row per document, or per piece of one, with
the input row carried along in the struct column ``document`` where it keeps
documents. Names of further columns can therefore never clash with results.

    line_dedup      lines that many documents repeat
    near_dup        groups of near-copies by word shingles
    passages        long passages that an earlier document already holds
    benchmarks      overlap with benchmark items
    licenses        licence notices in texts
    language        language identification
    token_files     token ids in columnar files
    packing         documents packed into fixed-length sequences
    chat            conversations as training text with a loss mask
    vector_search   exact nearest neighbours by inner product
    posting_lists   approximate nearest neighbours from an index of lists
    selection       a draw of documents that resemble a target set
    collocations    phrases whose words stand together more often than apart

Shared parts: ``rows`` (document rows and work tables), ``words`` (splitting
and hashing), ``seen`` (fixed-size filters of repeated hashes), ``graph``
(connected components), ``shingle_sets`` (exact similarity inside groups of
candidates), ``tokens`` (text to token ids).
"""
