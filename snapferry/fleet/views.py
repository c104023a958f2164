"""SQL for the views the application reads. A target stores these definitions; `{name}` is a table placeholder."""

USER_FULL_INFO = """
SELECT user_id, company_id, roles, managed_company_ids, mobile, mobile_verified, email, email_verified,
       name, avatar, activated, mfa_enabled, linked_providers, last_login_time, created_at, updated_at
FROM {tgt_user} account
"""

CONTROLLER_USER_PERMISSIONS = """
SELECT given.id, given.user_id, account.name AS user_name, account.email AS user_email,
       given.unit_id, device.system_id, device.sim_card_no,
       given.permission, given.send_sms_alarm, given.send_email_alarm, given.created_at, given.updated_at
FROM {tgt_assignment} given
JOIN {tgt_user} account ON account.user_id = given.user_id
JOIN {tgt_controller} device ON device.unit_id = given.unit_id
"""

USER_CONTROLLERS = """
SELECT given.user_id, account.name AS user_name, account.email AS user_email,
       given.unit_id, device.system_id, device.sim_card_no, device.activated AS controller_activated,
       given.permission, given.created_at AS assigned_at
FROM {tgt_assignment} given
JOIN {tgt_user} account ON account.user_id = given.user_id AND account.activated
JOIN {tgt_controller} device ON device.unit_id = given.unit_id AND device.activated
"""

# Append to either assignment view to add the salt columns from `operators.salting` to its join keys.
SALT_MATCH_FILTER = (
    "WHERE account.user_salt = given.user_salt AND device.unit_salt = given.unit_salt"
)

VIEWS = {
    "user_full_info": USER_FULL_INFO,
    "controller_user_permissions": CONTROLLER_USER_PERMISSIONS,
    "user_controllers": USER_CONTROLLERS,
}
