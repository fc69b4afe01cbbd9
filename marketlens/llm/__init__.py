"""Training-data preparation: operators that clean, deduplicate, mix and encode a text corpus."""
