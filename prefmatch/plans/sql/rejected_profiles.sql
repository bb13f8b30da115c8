-- uses: classified_documents
SELECT document_id, data, verdict FROM classified_documents WHERE verdict IN ('bad_json', 'bad_bound')
