"""DataFrame -> DataFrame transforms and reports over landed feeds and the warehouse."""
