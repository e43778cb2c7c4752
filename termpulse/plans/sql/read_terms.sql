-- include: terms
SELECT term_id, display_name, synonyms, image_url, line_no FROM terms
