-- Each embedding's links and component, by comparing every pair of a label. For checking small tables only.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
      AND len([part FOR part IN embedding IF part <> 0]) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector) THEN list_cosine_similarity(one.vector, other.vector) END >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other_id) AS component_id,
       vec_id = min(other_id) AS kept
FROM reached GROUP BY vec_id
