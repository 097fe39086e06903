"""DataFrame -> DataFrame operators over pages, posts and users."""
