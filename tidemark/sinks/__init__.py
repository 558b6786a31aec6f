"""Writers: versioned table merges, key-value hashes, search documents, text lines, topics."""
