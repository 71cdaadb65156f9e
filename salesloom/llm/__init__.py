"""Operators that turn crawled pages and raw documents into training data for language models.

| Module | Purpose |
| --- | --- |
| `warc` | Write pages to ZIP-packaged web archives and read them by byte range |
| `html_extraction` | Extract the main text of pages using per-host wrapper induction |
| `quality_rules` | Filter documents by rules, and entire hosts by their smoothed failure rate |
| `quality_classifier` | Filter documents by perplexity under a model trained on trusted text |
| `license_scan` | Label documents with the licence notices they contain |
| `simhash` | Cluster near duplicates |
| `decontamination` | Detect overlap with benchmark items |
| `token_counts` | Maintain token counts incrementally across inserts, updates and deletes |
| `sharding` | Split a corpus into equal-sized shards of documents with similar metadata |
| `packing` | Pack token ids into training sequences |

Documents must have `doc_id` and `text`, plus `lang` and `source` where an operator requires them.
Every operator selects the columns it needs first, so extra columns cannot cause name collisions.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
