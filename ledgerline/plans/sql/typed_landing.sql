SELECT * FROM typed
