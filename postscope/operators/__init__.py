"""``DataFrame -> DataFrame`` transformations over the post tables."""
