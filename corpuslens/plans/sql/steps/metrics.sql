-- Accuracy and F1 for each `grp` of `predicted`, a relation with a `label` and a `prediction`.
, metrics AS (
    SELECT grp,
           count(*) AS n_rows,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn,
           (tp + tn) / n_rows AS accuracy,
           coalesce(2 * tp / nullif(n_rows + tp - tn, 0), 0) AS f1,
           coalesce(2 * tn / nullif(n_rows + tn - tp, 0), 0) AS f1_of_label0,
           f1 * avg(label) + f1_of_label0 * avg(1 - label) AS weighted_f1
    FROM predicted
    GROUP BY grp
)
