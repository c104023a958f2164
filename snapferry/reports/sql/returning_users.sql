-- uses: polled_users
WITH polls AS (
    SELECT poll_no, lead(poll_no) OVER (ORDER BY poll_no) AS left_poll FROM poll_user GROUP BY poll_no
), gaps AS (
    SELECT user_id, left_poll, lead(poll_no) OVER (PARTITION BY user_id ORDER BY poll_no) AS back_poll
    FROM polled_users JOIN polls USING (poll_no)
    WHERE dropped_as IS NULL
    QUALIFY back_poll > left_poll
)
SELECT gaps.*, coalesce(dropped_as, 'absent') AS reason,
       (SELECT count(*) FROM tgt_identity i WHERE i.user_id = gaps.user_id) AS identity_count,
       (SELECT count(*) FROM tgt_mfa_factor f WHERE f.user_id = gaps.user_id) AS factor_count
FROM gaps
LEFT JOIN polled_users u ON u.user_id = gaps.user_id AND u.poll_no = left_poll
