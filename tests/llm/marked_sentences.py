"""Hand-written sentences with PII spans annotated in brackets. All people and numbers are fictional.

None of the given names appear in the tagger's cue list or come from its training data generator.
"""

ANNOTATED_SENTENCES = """
[Priya Raman] joined the board in March.
The report was written by [Oluwaseun Adeyemi] and checked by [Ingrid Halvorsen].
Please forward the invoice to [Mateo Quiroga] before Friday.
Yesterday [Yuki Tanabe] said the launch would slip by a week.
According to [Farid Benali], the bridge is safe.
We thank [Zofia Wojcik] for her careful comments.
My neighbour, [Dmitri Volkonsky], keeps bees on the roof.
Dr. [Nkechi Okafor] will see you at noon.
Dear Ms. [Lindqvist], your order has shipped.
Hi, my name is [Tobias Renner] and I cannot log in.
The prize went to [Amara Diallo-Keita] for her second novel.
Witnesses saw [Gareth T. Pemberton] leave at nine.
Signed: [Noor Haddad]
[Wei Zhang] and [Lucia Ferraro] share an office.
Ask [Siobhan O'Rourke] about the keys.
The lease names [Henrik van Daalen] as tenant.
I met [Rosalind] at the station.
[Juan Ignacio Salcedo] was elected treasurer.
Her lawyer [Bartholomew Finch] declined to comment.
Photo by [Keoni Makoa].
He moved to [48 Juniper Lane] last spring.
Deliveries go to [1200 Harbor View Drive] after six.
She was born on [14 October 1987] in a small town.
Call [555-0142] if the lift is stuck.
You can reach the caretaker at [(555) 010-7788] on weekdays.
His SSN: [123456780] was printed on the form.
Transfer the deposit to [XX00 1234 5678 9012 3456 78] by Monday.
Contact Customer Support if the problem persists.
Contact Human Resources for a copy of the handbook.
The Supreme Court heard the case in Buenos Aires.
We flew from New York to San Francisco on Tuesday.
Read our Privacy Policy and Terms of Service.
Machine Learning is offered every autumn.
The Golden Gate was hidden by fog.
Licensed under the Apache License, Version 2.0.
Ten Simple Ways To Keep Your Garden Green All Summer
She studied at Trinity College and works for Northwind Traders.
Our ferry leaves for Hong Kong at dawn.
Revenue rose from 1,204.50 to 1,377.25 between 2019 and 2021.
The meeting was moved to 2024-05-17.
Press Enter to continue.
Last Thursday the Finance Committee approved the budget.
""".strip().splitlines()
