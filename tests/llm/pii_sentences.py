"""Evaluation sentences for the PII tagger, with PII annotated as `{kind:value}`.

None of them appear in the tagger's training data. All names and numbers are synthetic.
"""

import re

_ANNOTATED_TEXT = """\
The committee thanked Mrs. {name:Odile Ferrand} for her report.
Afterwards Professor {name:Ingrid Halvorsen} took questions from the floor.
We were met by Mr. {name:van der Meulen} at the gate.
It was Dr. {name:Siobhan O'Rourke} who noticed the mistake.
Das Gutachten stammt von Herr {name:Jonas Eichwald}, der auch anreist.
Hello {name:Marisol}, thanks for the quick answer.
For tickets please contact {name:Duncan McAllister} before Friday.
The lease was signed by {name:Priya Raman} last autumn.
Kind regards, {name:Tomasz Wilk}
Author: {name:Helen J. Okafor}
Attn: {name:Yusuf Demir}
Hi, my name is {name:Carla Mendes-Ruiz} and this is my blog.
The parcel went to {address:27 Larkspur St}. by mistake.
Their flat at {address:1408 North Cedar Drive} has been sold.
Our old house, {address:9 Thistle Lane}, had no heating.
Sie zog 2019 in die {address:Birkenstraße 41} um.
Le colis attend au {address:18 rue Voltaire} depuis lundi.
Su oficina queda en {address:Calle Serrano 52} desde ayer.
The applicant was born on {birthdate:17 October 2003} and grew up abroad.
Her son, born {birthdate:2011-06-09}, attends the school.
Der Kläger, geboren am {birthdate:04.02.1968}, erschien nicht.
Elle est née le {birthdate:23/08/1991} à Lyon.
Birthday: {birthdate:April 12, 1987}
He showed passport number {idnumber:K4418207} at the border.
The form lists {idnumber:219-09-9999} as his SSN.
Presentó el DNI {idnumber:40571239T} en la entrada.
Passport: {idnumber:533801274}
In an emergency call {telephone:020 7946 0321} at once.
Tel. {telephone:089 5550172}
You can ring {telephone:415-555-0133} on weekdays.
Mobile: {telephone:07700 900412}
Téléphone: {telephone:01 99 00 41 27}
Smith | sales | {telephone:(312) 555-0188} | Chicago
Wire the deposit to {account:GB33 BUKB 2020 1555 5555 55} by Monday.
The refund went to account number {account:40318872} yesterday.
His card {account:4000 1234 5678 9011} was declined.
The request came from {device:2001:db8:4:a1::7f3} overnight.
The laptop {device:00:00:5e:00:53:af} joined the network.
Dear Sir or Madam, I am writing about the advert.
Dear Customer, your parcel is on its way.
Hello everyone and welcome back.
Order 7731902284410065 has been shipped.
Your tracking number 9400111899223817 is now active.
Invoice number 20417733 is overdue.
ISBN 978-0-00-000000-2 is out of print.
The treaty was signed on 14 May 1955 in Vienna.
The museum reopened on 03/04/2021 after repairs.
Wall Street closed higher on Tuesday.
We call this the Monte Carlo method.
The train leaves at 08:15:30 from platform 12.
Sales rose from 120 450 to 131 900 units.
The Supreme Court heard 64 cases in 2018.
Update to version 10.4.2 or later.
The idea was born in a garage.
Contact lenses should be cleaned daily.
The card game needs 52 cards and 4 players.
Results | 2019 | 2020 | 2021 | 4410
"""

_ANNOTATION_PATTERN = re.compile(r"\{(\w+):([^}]*)\}")

SENTENCES = [
    (_ANNOTATION_PATTERN.sub(r"\2", line), set(_ANNOTATION_PATTERN.findall(line)))
    for line in _ANNOTATED_TEXT.splitlines()
]
