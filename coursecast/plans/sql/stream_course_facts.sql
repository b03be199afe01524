-- After the whole ledger has streamed in, the facts equal the batch facts.
SELECT * FROM {course_facts} f
