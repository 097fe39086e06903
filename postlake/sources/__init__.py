"""Sources: the project's tables, the lake's folders and the search endpoint."""
