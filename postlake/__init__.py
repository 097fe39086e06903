"""postlake: a Spark-native lake for social-post search results.

Bronze pages of a paged search endpoint are landed as JSON lines, flattened
into silver post and user tables, and aggregated into gold daily engagement.
Every stage is a DataFrame -> DataFrame function; I/O sits at the edges.
"""

__version__ = "0.1.0"
