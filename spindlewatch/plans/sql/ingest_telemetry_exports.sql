SELECT * FROM typed_exports
