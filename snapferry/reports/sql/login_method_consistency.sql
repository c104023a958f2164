WITH listed AS (
    SELECT user_id, unnest(linked_providers) AS provider FROM tgt_user
), usable AS (
    SELECT user_id, count(*) FILTER (is_primary) AS primaries
    FROM tgt_mfa_factor
    WHERE is_enabled AND is_verified
    GROUP BY user_id
)
SELECT user_id, 'provider_unlisted' AS problem
FROM tgt_identity SEMI JOIN tgt_user USING (user_id) ANTI JOIN listed USING (user_id, provider)
UNION
SELECT user_id, 'provider_unbacked' FROM listed ANTI JOIN tgt_identity USING (user_id, provider)
WHERE provider IS NOT NULL
UNION SELECT user_id, 'factor_missing' FROM tgt_user ANTI JOIN usable USING (user_id) WHERE mfa_enabled
UNION SELECT user_id, 'factor_unused' FROM tgt_user JOIN usable USING (user_id) WHERE NOT mfa_enabled
UNION SELECT user_id, 'primary_count' FROM tgt_user JOIN usable USING (user_id) WHERE primaries <> 1
