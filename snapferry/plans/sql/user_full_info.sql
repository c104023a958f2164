SELECT user_id, company_id, roles, managed_company_ids, mobile, mobile_verified, email, email_verified, name, avatar,
       activated, mfa_enabled, linked_providers, last_login_time, created_at, updated_at
FROM tgt_user
