"""Reading tables and writing results: table readers, the shared job folder, key-bucketed merges, run tables,
CSV artifacts and the model store."""
