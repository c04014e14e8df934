-- DuckDB's levenshtein counts bytes, and an edit changes at most four. It narrows the pairs first;
-- each pair is then respelled in one-byte letters to count code points.
WITH titles AS (
    SELECT film_id, trim(lower(title), ' ') AS text FROM film WHERE trim(title, ' ') <> ''
), candidates AS MATERIALIZED (
    SELECT a.film_id AS film_id_a, b.film_id AS film_id_b,
           string_split(a.text, '') AS letters_a, string_split(b.text, '') AS letters_b
    FROM titles AS a
    JOIN titles AS b ON a.film_id < b.film_id AND abs(length(a.text) - length(b.text)) <= 2
    WHERE levenshtein(a.text, b.text) <= 8
), alphabets AS (
    SELECT *, list_sort(list_distinct(letters_a || letters_b)) AS alphabet FROM candidates
)
SELECT film_id_a, film_id_b,
       levenshtein(
           array_to_string([chr(list_position(alphabet, x)) FOR x IN letters_a], ''),
           array_to_string([chr(list_position(alphabet, x)) FOR x IN letters_b], '')
       )::INTEGER AS distance
FROM alphabets
WHERE distance <= 2
