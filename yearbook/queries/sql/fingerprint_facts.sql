SELECT row_id, hash_text, hash_key FROM {{file_facts}}
