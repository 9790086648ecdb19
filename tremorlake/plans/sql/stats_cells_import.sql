SELECT * FROM batch_store
