"""Raw feed readers and the stored tables of a mart."""
