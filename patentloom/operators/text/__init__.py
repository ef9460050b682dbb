"""Keywords, search and similarity from patent titles and abstracts."""
